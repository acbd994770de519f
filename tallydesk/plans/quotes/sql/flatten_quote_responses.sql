SELECT response_id, position, shape, insurer, plan, price_cents, currency FROM ${quote_records}
