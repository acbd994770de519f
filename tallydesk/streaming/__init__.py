"""Structured Streaming implementations of the reports.

Clicks and changes can arrive weeks late and must still be counted, so no job uses an event-time watermark.
The daily metrics and open worklist jobs keep running aggregates in Spark's state store; the other jobs merge each
micro-batch into their output table. All jobs record the batch ID when they commit, so replaying a batch after
a restart is idempotent.
"""
