"""Mine collocations: strongly associated word sequences such as names, terms and idioms.

A phrase's cohesion is measured at its weakest split. Its score is the minimum Dice coefficient
over all splits into a prefix and a suffix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.llm.phrase_counts import FrequencyTables, SizingConfig, count_phrases
from pipmill.llm.tables import saved, scratch_tables
from pipmill.plans.joins import lookup_join
from pipmill.plans.scans import with_row_number, scan_sorted, total

# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_percent: int = 80,
    top: int = 2000,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Return the ``top`` phrases of 2 to ``max_words`` words per ``lang``, with a 1-based ``rank``.

    Full texts are split into segments at ``. , ; : ! ?`` and line breaks, then into words at spaces
    and tabs; only ASCII letters are lowercased. ``a`` counts the occurrences of ``phrase`` within
    segments, including overlaps, and is at least ``min_count``. ``l`` and ``r`` are the prefix and
    suffix counts of its lowest-scoring split (the first on ties), and ``score`` is ``2a / (l + r)``
    in integer millionths. ``n`` is the language's total word count. A phrase is excluded if a longer
    phrase contains it, reaches ``min_count`` and has at least ``absorbed_percent`` of its count.

    Score ties are broken by descending count, then by UTF-8 order. Null text is treated as empty,
    a null language becomes ``und``, and rows are not deduplicated. No other columns are read.
    Empty input, or a language with no frequent phrases, produces no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A phrase has at least two words and occurs at least once")
    with scratch_tables(docs.sparkSession) as scratch:
        frequencies = count_phrases(docs, min_count, max_words, scratch, sizing)
        scored = scratch.save(score_weakest_splits(frequencies, absorbed_percent))
        decoded = scratch.save(
            _decode_phrases(_filter_top_candidates(scored, top), frequencies.words)
        )
        with_sort_keys = decoded.withColumns(
            {"by_score": -F.col("score"), "by_count": -F.col("a")}
        )
        ranked = with_row_number(
            with_sort_keys,
            ["lang"],
            ["by_score", "by_count", "phrase"],
            "rank",
            start=1,
        )
        top_phrases = lookup_join(
            ranked.filter(F.col("rank") <= top), frequencies.totals, ["lang"]
        )
        return saved(
            top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def score_weakest_splits(
    frequencies: FrequencyTables, absorbed_percent: int
) -> DataFrame:
    """Return ``ids, lang, a, score, l, r`` for each phrase not subsumed by a longer one."""
    n_words, split_pos = F.size("ids"), F.col("cut")
    phrases = frequencies.phrases.select("ids", F.col("count").alias("a"))
    # A subphrase is at least as frequent as any phrase containing it,
    # so checking one-word extensions is sufficient.
    subphrases = F.explode(
        F.array(F.slice("ids", 1, n_words - 1), F.slice("ids", 2, n_words - 1))
    )
    extension_counts = phrases.filter(n_words > 2).select(
        subphrases.alias("ids"), F.col("a").alias("longer")
    )
    unsubsumed = (
        phrases.unionByName(extension_counts, allowMissingColumns=True)
        .groupBy("ids")
        .agg(F.max("a").alias("a"), F.zeroifnull(F.max("longer")).alias("longer"))
        .filter(
            (F.col("longer") == 0)
            | (100 * _widen_count("longer") < absorbed_percent * _widen_count("a"))
        )
    )

    unigrams = frequencies.words.select(F.array("id").alias("ids"), "count", "lang")
    ngrams = unigrams.unionByName(frequencies.phrases, allowMissingColumns=True)
    splits = unsubsumed.select(
        "ids", "a", F.explode(F.sequence(F.lit(1), n_words - 1)).alias("cut")
    )
    split_columns = {
        "first": F.slice("ids", 1, split_pos),
        "rest": F.slice("ids", split_pos + 1, n_words),
    }
    splits = lookup_join(
        splits.withColumns(split_columns), ngrams.toDF("first", "l", "lang"), ["first"]
    )
    splits = lookup_join(splits, ngrams.drop("lang").toDF("rest", "r"), ["rest"])
    score = F.call_function(
        "div", 2 * MAX_SCORE * _widen_count("a"), _widen_count("l") + _widen_count("r")
    ).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    scored = splits.groupBy("ids", "a").agg(F.max("lang").alias("lang"), weakest_split)
    return scored.select("ids", "lang", "a", "weakest.score", "weakest.l", "weakest.r")


def _widen_count(column: str) -> Column:
    """Cast a count column to decimal so that products stay exact beyond 64 bits."""
    return F.col(column).cast("decimal(20, 0)")


def _filter_top_candidates(scored: DataFrame, top: int) -> DataFrame:
    """Keep the ``top`` highest-scoring phrases per language, including ties."""
    score_counts = scored.groupBy("lang", (-F.col("score")).alias("falling")).count()
    thresholds = (
        scan_sorted(score_counts, ["lang"], ["falling"], reached=total(F.col("count")))
        .filter(F.col("reached") - F.col("count") < top)
        .groupBy("lang")
        .agg((-F.max("falling")).alias("lowest"))
    )
    return (
        lookup_join(scored, thresholds, ["lang"])
        .filter(F.col("score") >= F.col("lowest"))
        .drop("lowest")
    )


def _decode_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``phrase`` text."""
    exploded = phrases.select("*", F.posexplode("ids").alias("place", "id"))
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    grouped = lookup_join(exploded, words.select("id", "word"), ["id"]).groupBy(
        *phrases.columns
    )
    return grouped.agg(F.array_join(ordered_words, " ").alias("phrase")).drop("ids")
