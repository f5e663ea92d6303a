"""Remove boilerplate lines that appear on many distinct sites.

Each line's distinct site count is estimated with a HyperLogLog sketch, which merges in fixed space
however frequent the line is. Exact counts are computed only for estimates close to the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.llm.columns import WORD_PATTERN, fingerprint, pack_columns, unpack_columns
from viewmill.llm.steps import Store, written_steps
from viewmill.sources.scratch import materialise

_WHITESPACE_CHARS = " \t\r\f\v"
# An estimate is trusted if it is this many standard errors, plus one site, away from the threshold.
_STANDARD_ERRORS = 6
# A cleaned text is a remnant if at least this fraction was removed and the full text was a near duplicate.
_REMNANT_LOSS_THRESHOLD = 0.25
_SHINGLE_WORDS, _NEAR_COPY = 5, 0.75


def _split_lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


def _explode_line_occurrences(docs: DataFrame, site: Column) -> DataFrame:
    """Return one row per non-blank line, with its document, ``site``, line ``number``, byte ``share`` and fingerprint."""
    keyed = docs.select(
        "doc_id",
        "text",
        fingerprint("doc_id", "text").alias("row_key"),
        site.alias("site"),
    )
    with_size = keyed.withColumn("size", F.octet_length("text"))
    lines = with_size.select(
        "doc_id",
        "row_key",
        "site",
        "size",
        F.posexplode(_split_lines("text")).alias("number", "line"),
    )
    trimmed = lines.withColumn(
        "line", F.btrim("line", F.lit(_WHITESPACE_CHARS))
    ).filter(F.col("line") != "")
    byte_fraction = (F.octet_length("line") / F.col("size")).cast("float")
    return trimmed.withColumns(
        {"share": byte_fraction, "line": fingerprint("line")}
    ).drop("size")


def _find_cross_site_lines(
    occurrences: DataFrame,
    candidates: DataFrame,
    min_sites: int,
    error_margin: float,
    store: Store,
) -> DataFrame:
    """Return the candidate lines that appear on at least ``min_sites`` sites."""
    is_above_margin = F.col("estimate") >= min_sites + error_margin
    verified = (
        store(
            occurrences.join(candidates.filter(~is_above_margin), "line").select(
                "line", "first_id", "site"
            )
        )
        .groupBy("line", "first_id")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .select("line", "first_id")
        .union(verified.select("line", "first_id"))
    )


def _hash_shingles(words_col: str) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words_col) - _SHINGLE_WORDS + 1, F.lit(1))
    )
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.xxhash64(F.slice(words_col, start, _SHINGLE_WORDS))
        )
    )


def _find_near_duplicate_remnants(
    docs: DataFrame, removals: DataFrame, store: Store
) -> DataFrame:
    """Set ``copy_of`` for rows that reach the loss threshold and are near duplicates of their origin.

    A row's origin is the document that retains most of its removed lines. Each row is compared only
    with its origin, which avoids pairwise comparisons within large duplicate clusters.
    """
    high_loss_rows = store(
        removals.filter(F.col("loss") >= _REMNANT_LOSS_THRESHOLD).select(
            "row_key", "origin"
        )
    )
    keyed = docs.select(
        fingerprint("doc_id", "text").alias("row_key"), "doc_id", "text"
    )
    candidates = store(
        keyed.join(high_loss_rows, "row_key").filter(
            ~F.col("doc_id").eqNullSafe(F.col("origin"))
        )
    )
    origins = docs.select(F.col("doc_id").alias("origin"), "text").join(
        high_loss_rows.select("origin").distinct(), "origin"
    )
    pairs = candidates.join(
        store(origins.groupBy("origin").agg(F.max("text").alias("original"))), "origin"
    )
    text_cols = ("text", "original")
    tokenized = pairs.withColumns(
        {
            name: F.regexp_extract_all(F.lower(name), F.lit(WORD_PATTERN), 0)
            for name in text_cols
        }
    )
    shingle_sets = tokenized.withColumns(
        {name: _hash_shingles(name) for name in text_cols}
    )
    is_near_duplicate = F.size(F.array_intersect(*text_cols)) >= _NEAR_COPY * F.size(
        F.array_union(*text_cols)
    )
    return shingle_sets.groupBy("row_key").agg(
        F.min(F.when(is_near_duplicate, F.col("origin"))).alias("copy_of")
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 12,
    mark_remnants: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from each ``text``, and add ``n_removed_lines``.

    Lines are compared after trimming whitespace, and blank lines are always kept. With ``keep_first``,
    a line is retained in the document with the lowest ``doc_id`` that contains it, preserving one copy
    of a syndicated article. Its near duplicates are then reduced to their edited lines, which downstream
    steps cannot distinguish from new text. ``mark_remnants`` adds ``copy_of``: for a row that loses at least
    a quarter of its text, the id of the other document that retains its lines, if the two were near duplicates.

    Every row is returned, and texts without boilerplate, including nulls, are unchanged. Texts are never
    truncated. Null sites and repeats within a site do not add to a line's site count, and a null id
    never counts as the first. Other columns pass through unless an output column has the same name.
    Empty input produces empty output.
    """
    error_margin = 1 + _STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2) * min_sites
    site = (F.col(site) if isinstance(site, str) else site).cast("string")
    with written_steps(docs.sparkSession) as store:
        occurrences = store(
            _explode_line_occurrences(docs, F.when(site.isNotNull(), F.xxhash64(site)))
        )
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
        candidates = store(
            occurrences.groupBy("line")
            .agg(estimate.alias("estimate"), F.min("doc_id").alias("first_id"))
            .filter(F.col("estimate") >= min_sites - error_margin)
        )
        boilerplate = occurrences.join(
            store(
                _find_cross_site_lines(
                    occurrences, candidates, min_sites, error_margin, store
                )
            ),
            "line",
        )
        if keep_first:
            boilerplate = boilerplate.filter(
                F.coalesce(F.col("doc_id") != F.col("first_id"), F.lit(True))
            )
        removed_lines = F.col("gone")
        removals = boilerplate.groupBy("row_key").agg(
            F.sort_array(F.collect_set(F.struct("number", "share"))).alias("gone"),
            F.mode("first_id", deterministic=True).alias("origin"),
        )
        removed_fraction = F.aggregate(
            removed_lines["share"], F.lit(0.0), lambda acc, x: acc + x
        )
        removals = removals.select(
            "row_key",
            removed_lines["number"].alias("removed"),
            "origin",
            removed_fraction.alias("loss"),
        )
        if mark_remnants:
            removals = store(removals)
            removals = removals.join(
                _find_near_duplicate_remnants(docs, removals, store), "row_key", "left"
            )
        removals = materialise(removals.drop("origin", "loss"))

    rows = pack_columns(docs, row_key=fingerprint("doc_id", "text")).join(
        removals, "row_key", "left"
    )
    rows = rows.withColumn(
        "lines", F.when(F.col("removed").isNotNull(), _split_lines("row.text"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda idx: F.col("lines")[idx]), "\n"
    )
    return unpack_columns(
        rows,
        text=F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
            cleaned_text
        ),
        n_removed_lines=F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
        **({"copy_of": "copy_of"} if mark_remnants else {}),
    )
