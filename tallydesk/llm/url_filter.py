"""Allow or block URLs by explicit rules, falling back to a classifier over the words in the host and path.

A unigram model segments names such as ``bestcasinobonus`` into words, which multinomial naive Bayes then
scores. Without manual labels, training uses weak supervision from the crawl: a site is labelled as blocked if
its host contains a seed term, and words common to those sites then raise the block probability of others.

A name is segmented only if every segment is a plausible word, so a term that is just a substring of a longer word
neither labels nor blocks a site. The vocabulary and weights are joined as tables, so neither has to be truncated.
"""

import math
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    exp,
    explode,
    flatten,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    translate,
    when,
    zeroifnull,
)

from tallydesk.llm.segmentation import (
    load_common_words,
    train_unigram_model,
    segment_names,
)
from tallydesk.llm.tables import read_corpus
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"
# Dirichlet prior pseudo-counts: one for every word, split proportionally between the classes, and one for seed terms
# in the blocked class. The latter lets naive Bayes use labelled features alongside labelled examples (Settles, 2011).
SMOOTHING = 2.0
SEED_PSEUDO_COUNT = 50

# Matches script and style elements with their contents, other tags, and character references.
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1[^<>]*+>?|\z)|<[^<>]*+>|&#?\w++;"

# Host name terms that indicate gambling, adult, pharmacy, spam, advertising and piracy sites.
SEED_TERMS = (
    *(
        "casino",
        "casinos",
        "poker",
        "bet",
        "bets",
        "betting",
        "gambling",
        "slots",
        "jackpot",
        "roulette",
        "lottery",
    ),
    *("adult", "porn", "porno", "xxx", "sex", "escort", "escorts", "nude", "erotic"),
    *("pills", "viagra", "cialis", "steroids"),
    *("spam", "scam", "phishing", "malware", "payday", "ads", "adserver", "clickbait"),
    *("warez", "keygen", "torrent", "torrents"),
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


EXAMPLE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


@dataclass(frozen=True)
class UrlModel:
    """The prior log odds of blocking, and a table of the log-odds ``weight`` that each ``word`` adds."""

    prior: float
    weights: DataFrame


def split_urls(pages: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Parse each ``(page_id, url)`` row into ``(serial, page_id, host, path, host_words, path_words)``.

    The host follows the first ``://``, with ASCII letters lowercased. A null URL, or one without ``://``, has an
    empty host and path and no words. URLs are never truncated, and ``serial`` distinguishes duplicate rows.
    Other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf("array<string>")
    def extract_names(url_parts: pa.Array) -> pa.Array:
        letter_runs = [
            re.findall(r"[^\W\d_]+", unquote(part).lower())
            for part in url_parts.to_pylist()
        ]
        return pa.array(letter_runs, pa.list_(pa.string()))

    def collect_words(condition: Column) -> Column:
        return flatten(
            sort_array(collect_list(when(condition, struct("place", "words"))))["words"]
        )

    url, pattern = make_valid_utf8(coalesce("url", lit(""))), r"://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase
    ).alias("host")
    row_id = monotonically_increasing_id().alias("serial")
    path = regexp_extract(url, pattern, 2).alias("path")
    parsed = pages.select(row_id, "page_id", host, path)
    with_names = materialize(
        parsed.withColumns(
            {"in_host": extract_names("host"), "in_path": extract_names("path")}
        )
    )

    exploded_names = posexplode(concat("in_host", "in_path")).alias("place", "name")
    names = with_names.select(
        "serial", size("in_host").alias("host_names"), exploded_names
    )
    is_host = col("place") < col("host_names")
    by_url = join_skewed_lookup(
        names, segment_names(names, unigrams), ["name"]
    ).groupBy("serial")
    words = by_url.agg(
        collect_words(is_host).alias("host_words"),
        collect_words(~is_host).alias("path_words"),
    )
    word_cols = [
        coalesce(column, array()).alias(column)
        for column in ("host_words", "path_words")
    ]
    return materialize(
        with_names.join(words, "serial", "left").select(*parsed.columns, *word_cols)
    )


def label_by_terms(urls: DataFrame, terms: Collection[str] = SEED_TERMS) -> DataFrame:
    """Add a ``blocked`` label to the output of `split_urls`, true if any host word is in ``terms``."""
    return urls.withColumn(
        "blocked", exists("host_words", lambda word: word.isin(list(terms)))
    )


def train_url_model(
    labelled: DataFrame, terms: Collection[str] = SEED_TERMS
) -> UrlModel:
    """Fit naive Bayes on the host and path words of all URLs with a non-null ``blocked`` label.

    Words are deduplicated per site, so that a large site or duplicate rows cannot dominate a class.
    """
    labelled = labelled.filter(col("blocked").isNotNull())
    class_counts = [
        count_if("blocked").alias("bad"),
        count_if(~col("blocked")).alias("good"),
    ]
    n_blocked, n_allowed = (
        labelled.select("host", "blocked").distinct().agg(*class_counts).first()
    )
    occurrences = labelled.select(
        "host", "blocked", explode(concat("host_words", "path_words")).alias("word")
    )
    seeds = labelled.sparkSession.createDataFrame(
        pa.table({"word": pa.array(terms, pa.string())})
    )
    training_words = occurrences.distinct().unionByName(seeds, allowMissingColumns=True)
    counts = materialize(training_words.groupBy("word").agg(*class_counts))
    blocked_total, allowed_total = (
        1 + (total or 0) for total in counts.agg(F.sum("bad"), F.sum("good")).first()
    )

    smoothing = SMOOTHING / (blocked_total + allowed_total)
    blocked_count = col("bad") + when(
        col("word").isin(list(terms)), SEED_PSEUDO_COUNT
    ).otherwise(0)
    weight = log(
        (blocked_count / blocked_total + smoothing)
        / (col("good") / allowed_total + smoothing)
    )
    return UrlModel(
        math.log((n_blocked + 1) / (n_allowed + 1)),
        counts.select("word", weight.alias("weight")),
    )


def classify_urls(
    urls: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, block_probability)`` for each row from `split_urls`.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is null and the URL
    is blocked only if its block probability is strictly above 0.5. Out-of-vocabulary words are ignored.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    words = urls.select(
        "serial", explode(concat("host_words", "path_words")).alias("word")
    )
    # Sum as decimals so that the result does not depend on row order.
    total_weight = (
        F.sum(col("weight").cast("decimal(18, 12)")).cast("double").alias("evidence")
    )
    evidence = (
        join_skewed_lookup(words, model.weights, ["word"])
        .groupBy("serial")
        .agg(total_weight)
    )
    prob = 1 / (1 + exp(-model.prior - zeroifnull("evidence")))
    scored = urls.join(evidence, "serial", "left").withColumns(
        {"fit": _longest_matching_rule(rules), "chance": prob}
    )
    verdict = coalesce("fit.verdict", when(col("chance") > 0.5, BLOCK).otherwise(ALLOW))
    decision = [
        col("fit.name").alias("rule"),
        verdict.alias("verdict"),
        col("chance").alias("block_probability"),
    ]
    return scored.select("page_id", "host", "path", *decision)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        matches = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            matches,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] = EXAMPLE_RULES,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Classify every page's URL, training on labels derived from the seed terms.

    The vocabulary comes from the pages' full text and `load_common_words`. Null HTML contributes no words.
    """
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select(regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"))
    urls = split_urls(
        pages,
        train_unigram_model(texts, SEED_TERMS, load_common_words(vocabulary_path)),
    )
    return classify_urls(urls, train_url_model(label_by_terms(urls)), rules)
