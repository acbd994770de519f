"""Text statistics for the quality rules, computed per row with built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"\p{Lu}"
NON_LETTER = r"[^\p{L}\x20\x09-\x0D\p{M}]"
WINDOW_WORDS = 5

TEXT_COUNTS_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS first_word FROM parts),
windows AS (
    SELECT doc_id, first_word
    FROM (SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY first_word ROWS BETWEEN 0 FOLLOWING AND 4 FOLLOWING)
          FROM placed) AS spelt(doc_id, word, first_word, five)
    WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT first_word + step) AS n FROM windows, range(5) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words
FROM parts LEFT JOIN repeats USING (doc_id)
"""


def text_counts(text: Column) -> Column:
    """Return a struct of text statistics, all 0 for null or empty text.

    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any 5-gram that occurs more than once, including its first occurrence.
    """
    text = coalesce(text, lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_capitals": regexp_count(text, lit(CAPITAL)),
            "n_non_letters": regexp_count(text, lit(NON_LETTER)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    text_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            text_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent.

    All n-grams are first sorted as packed integers: a 32-bit hash followed by the start index. Only the few
    that share a hash are then converted to strings and sorted again, which rules out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(indices: Column) -> Column:
        increments = transform(
            indices,
            lambda start, i: least(lit(WINDOW_WORDS), start - get(indices, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    packed_ngrams = transform(
        starts, lambda start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _filter_duplicates_by_key(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    return _evaluate_once(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicates_by_key(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. The key must be a prefix of their sort order."""

    def filter_sorted(ordered: Column) -> Column:
        def is_duplicate(element: Column, i: Column) -> Column:
            return (key(element) == key(get(ordered, i - 1))) | (
                key(element) == key(get(ordered, i + 1))
            )

        return F.filter(ordered, is_duplicate)

    return _evaluate_once(sort_array(elements), filter_sorted)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would recompute it for every element."""
    return transform(array(value), func)[0]
