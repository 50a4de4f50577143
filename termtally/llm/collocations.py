"""Mine collocations: phrases whose words occur together far more often than separately, such as names and idioms.

Phrases are counted by :mod:`termtally.llm.phrase_counts`. All later steps run in Spark SQL on the frequent phrases
only. There are two sources of skew: a common word appears in many phrases, so subphrase counts use a salted join, and
one language may account for most phrases, so ranking uses a multi-stage top-k.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.joins import broadcast_if_few_rows
from termtally.llm.phrase_counts import SHARD_SUFFIXES, PhraseCounts, count_phrases

MIN_COUNT = 10
MAX_WORDS = 3
COVERING_PERCENT = 50
TOP_K = 2000

_SCORE_SCALE = 1_000_000
_N_SALTS = 4096
_TOP_K_FAN_IN = 8


def _split_phrases(phrases: DataFrame) -> DataFrame:
    """Return ``lang, phrase, a, side, part`` for each split of a phrase: prefix at ``side``, suffix at ``-side``."""
    n_words = F.size(F.split("phrase", " "))
    splits_df = phrases.select(
        "lang", "phrase", F.col("n").alias("a"), n_words.alias("n_words")
    )
    splits_df = splits_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    prefix, suffix = (
        F.expr(f"substring_index(phrase, ' ', {count})")
        for count in ("cut", "cut - n_words")
    )
    sides = F.stack(F.lit(2), "cut", prefix, -F.col("cut"), suffix)
    return splits_df.select("lang", "phrase", "a", sides.alias("side", "part"))


def _with_part_counts(parts: DataFrame, counts: PhraseCounts) -> DataFrame:
    """Add each part's count ``n`` with a salted join to avoid hot keys. Counts are replicated only to salts in use."""
    salted_df = parts.withColumn("salt", F.pmod(F.hash("phrase"), F.lit(_N_SALTS)))
    salts_df = salted_df.groupBy("lang", "part").agg(
        F.collect_set("salt").alias("salts")
    )
    lookup_df = counts.words.union(counts.phrases).withColumnRenamed("phrase", "part")
    replicated_df = salts_df.join(lookup_df.hint("merge"), ["lang", "part"]).withColumn(
        "salt", F.explode("salts")
    )
    return salted_df.join(
        replicated_df.drop("salts").hint("merge"), ["lang", "part", "salt"]
    )


def _score_split(place: int) -> Column:
    """Return ``score, place, l, r`` for the split after ``place`` words, or null. Decimals keep the products exact."""
    prefix_count, suffix_count = (
        F.max(F.when(F.col("side") == side, F.col("n"))) for side in (place, -place)
    )
    phrase_count, left, right = (
        count.cast("decimal(19, 0)")
        for count in (F.col("a"), prefix_count, suffix_count)
    )
    score = F.call_function(
        "div", phrase_count * phrase_count * _SCORE_SCALE, left * right
    )
    fields = (
        score.alias("score"),
        F.lit(place).alias("place"),
        prefix_count.alias("l"),
        suffix_count.alias("r"),
    )
    return F.when(prefix_count.isNotNull(), F.struct(*fields))


def score_phrases(
    counts: PhraseCounts, max_words: int, covering_percent: int = COVERING_PERCENT
) -> DataFrame:
    """Return ``lang, phrase, a, l, r, score`` for each counted phrase that is not subsumed by a longer one.

    A phrase with count ``a`` can be split into a prefix with count ``l`` and a suffix with count ``r``. The split
    scores ``floor(1,000,000 * a * a / (l * r))``, which is exact for counts below 10**16. The lowest-scoring split is
    used, with ties going to the earliest. A phrase is dropped if it is contained in a longer phrase that accounts for
    at least ``covering_percent`` of its occurrences, even if the longer phrase is also dropped.
    """
    parts_df = _split_phrases(counts.phrases)
    min_split = F.array_min(F.array(*map(_score_split, range(1, max_words))))
    scored_df = (
        _with_part_counts(parts_df, counts)
        .groupBy("lang", "phrase", "a")
        .agg(min_split.alias("cut"))
    )
    # The most frequent phrase containing a given phrase is one word longer, so it has that phrase as prefix or suffix.
    by_subphrase = parts_df.filter(F.col("part").contains(" ")).groupBy(
        "lang", F.col("part").alias("phrase")
    )
    return (
        scored_df.join(
            by_subphrase.agg(F.max("a").alias("n_covered")).hint("merge"),
            ["lang", "phrase"],
            "left",
        )
        .filter(
            F.col("n_covered").isNull()
            | (100 * F.col("n_covered") < covering_percent * F.col("a"))
        )
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _top_k_per_language(
    df: DataFrame, n_rows: int, top: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each language's first ``top`` rows with their ``rank``. No task sorts more than a few times ``top``."""

    def select_top_k(candidates: DataFrame, *bucket_cols: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("lang", *bucket_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= top)

    n_buckets = -(-n_rows // top)
    while (n_buckets := -(-n_buckets // _TOP_K_FAN_IN)) > 1:
        df = select_top_k(df, F.pmod(F.xxhash64("phrase"), F.lit(n_buckets)))
    return select_top_k(df)


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    covering_percent: int = COVERING_PERCENT,
    top: int = TOP_K,
    shard_suffixes: int = SHARD_SUFFIXES,
) -> DataFrame:
    """Find the ``top`` collocations per language in ``(lang, text)`` rows.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the language's total word count. See
    :func:`~termtally.llm.phrase_counts.count_phrases` for the counting rules, including null, long and duplicate rows,
    and :func:`score_phrases` for scoring. Ranks start at 1 and are ordered by descending score, then descending ``a``,
    then the phrase's bytes. A language with no frequent phrases returns no rows, and neither does an empty input.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    counts = count_phrases(docs, min_count, max_words, shard_suffixes)
    word_totals_df = counts.words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent_counts = counts._replace(
        words=counts.words.filter(F.col("n") >= min_count)
    )
    scored_df = score_phrases(frequent_counts, max_words, covering_percent)
    top_df = _top_k_per_language(
        scored_df, counts.phrases.count(), top, [F.desc("score"), F.desc("a"), "phrase"]
    )
    return top_df.join(broadcast_if_few_rows(word_totals_df), "lang").select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )
