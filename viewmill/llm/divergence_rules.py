"""Quality rules based on the divergence between a document's distributions and those of its language.

A language profile consists of a character class histogram and a common word histogram, both
aggregated over the whole corpus. Documents are compared with profiles by Jensen-Shannon distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from viewmill.llm.batches import (
    TokenizedTexts,
    as_bytes,
    count_character_classes,
    to_struct_array,
    count_cooccurrences,
    iter_text_chunks,
    make_text_udf,
)
from viewmill.llm.columns import pack_columns, unpack_columns, with_struct_fields
from viewmill.llm.steps import written_steps
from viewmill.operators.ranking import top_per_group
from viewmill.sources.scratch import materialise

SYMBOLS = b"#*$%&|<>"
# Texts with a higher symbol-to-word ratio are excluded from language profiles.
_MAX_SYMBOL_RATIO = 0.1
# Normalized form of a punctuation-only word. Every profile has a bin for it, regardless of frequency.
_PUNCTUATION_ONLY_TOKEN = b""
# Sentinel character class that holds a language's text count.
_TEXT_COUNT_KEY = -1

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reference string, class_distance double, word_distance double"
)
_COUNTS = "lang string, word binary, character_class int, occurrences long"


@dataclass(frozen=True)
class QualityThresholds:
    """Document quality thresholds, and the minimum eligible texts and words needed to profile a language.

    Distance thresholds range from 0 to 1 and are relaxed for short documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    class_distance: float = 0.20
    word_distance: float = 0.33
    reference_texts: int = 5
    reference_words: int = 1000


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class and common word distributions. The last word bin covers all other words."""

    lang: str | None
    class_shares: np.ndarray
    words: list[bytes]
    word_shares: np.ndarray


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of counts and the reference distribution."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((probs + reference) / 2)
            - (entropy(probs) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _adjust_threshold_for_length(threshold: float, counts: np.ndarray) -> np.ndarray:
    """Relax the threshold by three times the divergence expected from sampling noise at this sample size."""
    expected_divergence = (counts.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return np.sqrt(threshold**2 + 3 * expected_divergence)


def _evaluate_base_rule(
    words: TokenizedTexts, thresholds: QualityThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count of words in repeated trigrams, and whether it is too short or too repetitive."""
    repeat_counts = words.total(words.in_repeated_window(3))
    return repeat_counts, (words.counts < thresholds.min_words) | (
        100 * repeat_counts > thresholds.max_repeat_percent * words.counts
    )


def _count_symbols(texts: np.ndarray) -> np.ndarray:
    return np.array([len(text) - len(text.translate(None, SYMBOLS)) for text in texts])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Normalize words for lookup by lowercasing ASCII letters and stripping surrounding punctuation."""
    return pc.ascii_trim(pc.ascii_lower(vocabulary), punctuation).cast(pa.binary())


def _count_batch_by_language(
    batch: pa.RecordBatch, thresholds: QualityThresholds
) -> Iterator[pa.RecordBatch]:
    """Yield per-language word and character class counts for the eligible texts in a batch."""
    schema = pa.schema(
        {
            "lang": pa.string(),
            "word": pa.binary(),
            "character_class": pa.int32(),
            "occurrences": pa.int64(),
        }
    )
    for lang in batch["lang"].unique():
        partial_counts, class_counts = [], 0
        for texts in iter_text_chunks(
            batch["text"].filter(pc.equal(batch["lang"], lang))
        ):
            words = TokenizedTexts(texts)
            is_eligible = ~_evaluate_base_rule(words, thresholds)[1] & (
                _count_symbols(as_bytes(texts)) <= _MAX_SYMBOL_RATIO * words.counts
            )
            class_counts += np.append(
                is_eligible.sum(),
                count_character_classes(texts)[is_eligible].sum(axis=0),
            )
            word_counts = np.bincount(
                words.codes[is_eligible[words.owner]], minlength=len(words.vocabulary)
            )
            partial_counts.append(
                pa.table(
                    {"word": _normalize_words(words.vocabulary), "seen": word_counts}
                ).filter(word_counts > 0)
            )
        word_totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("seen", "sum")])
        )
        for columns in (
            {"word": word_totals["word"], "occurrences": word_totals["seen_sum"]},
            {
                "character_class": _TEXT_COUNT_KEY + np.arange(len(class_counts)),
                "occurrences": class_counts,
            },
        ):
            num_rows = len(columns["occurrences"])
            output_columns = (
                {name: pa.nulls(num_rows) for name in schema.names}
                | columns
                | {"lang": pa.repeat(lang, num_rows)}
            )
            yield from pa.table(output_columns).cast(schema).to_batches()


def aggregate_language_counts(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    num_common_words: int = 24,
) -> DataFrame:
    """Aggregate the total ``words``, character ``classes`` counts and most ``common`` words for each ``lang``.

    Short, repetitive and symbol-heavy texts are excluded. Null languages are dropped, as are languages with too
    few texts or words, whose profiles would trivially match their own texts. Frequency ties are broken by word.
    """
    texts_df = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    partial_counts_df = texts_df.mapInArrow(
        lambda batches: (
            counts
            for batch in batches
            for counts in _count_batch_by_language(batch, thresholds)
        ),
        _COUNTS,
    )
    with written_steps(docs.sparkSession) as checkpoint:
        counts_df = checkpoint(
            partial_counts_df.groupBy("lang", "word", "character_class").agg(
                F.sum("occurrences").alias("n")
            )
        )
        totals_df = counts_df.groupBy("lang", "character_class").agg(
            F.sum("n").alias("n")
        )
        is_class = F.col("character_class") > _TEXT_COUNT_KEY
        is_word = F.col("word").isNotNull()
        sort_keys = [F.col("word") != _PUNCTUATION_ONLY_TOKEN, F.desc("n"), "word"]
        common_words_df = top_per_group(
            counts_df.where(is_word), ["lang"], sort_keys, num_common_words
        )
        return materialise(
            totals_df.unionByName(common_words_df, allowMissingColumns=True)
            .groupBy("lang")
            .agg(
                F.max(F.when(is_class.isNull() & ~is_word, F.col("n"))).alias("words"),
                F.sort_array(
                    F.collect_list(F.when(is_class, F.struct("character_class", "n")))
                )["n"].alias("classes"),
                F.max(
                    F.when(F.col("character_class") == _TEXT_COUNT_KEY, F.col("n"))
                ).alias("texts"),
                F.sort_array(
                    F.collect_list(F.when(is_word, F.struct("position", "word", "n")))
                ).alias("common"),
            )
            .where(
                (F.col("words") >= max(thresholds.reference_words, 1))
                & (F.col("texts") >= thresholds.reference_texts)
            )
        )


def _build_language_profile(row: dict) -> LanguageProfile:
    """Normalize one row of ``aggregate_language_counts`` output into a language profile."""
    total_words = row["words"]
    class_counts = np.array(row["classes"])
    word_counts = {_PUNCTUATION_ONLY_TOKEN: 0} | {
        bytes(entry["word"]): entry["n"] for entry in row["common"]
    }
    word_shares = (
        np.array([*word_counts.values(), total_words - sum(word_counts.values())])
        / total_words
    )
    return LanguageProfile(
        row["lang"], class_counts / class_counts.sum(), list(word_counts), word_shares
    )


def _split_languages_by_share(
    languages_df: DataFrame, min_share: float
) -> tuple[list[LanguageProfile], DataFrame]:
    """Return profiles for the main languages (at most ``1 / min_share``) and a DataFrame of the rest."""
    is_main = F.col("words") >= min_share * (
        languages_df.agg(F.sum("words")).first()[0] or 0
    )
    main_languages_df = languages_df.where(is_main).orderBy(F.desc("words"), "lang")
    return [
        _build_language_profile(row) for row in main_languages_df.collect()
    ], languages_df.where(~is_main)


def fit_language_profiles(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    num_common_words: int = 24,
    main_share: float = 0.002,
) -> list[LanguageProfile]:
    """Fit profiles for scoring other texts, one per language with at least ``main_share`` of all words."""
    return _split_languages_by_share(
        aggregate_language_counts(docs, thresholds, num_common_words), main_share
    )[0]


def _evaluate_texts(
    texts: pa.Array, profiles: list[LanguageProfile], thresholds: QualityThresholds
) -> dict:
    words = TokenizedTexts(texts)
    raw_texts = as_bytes(texts)
    repeat_counts, base_failed = _evaluate_base_rule(words, thresholds)
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": _count_symbols(raw_texts),
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
    }
    if not profiles:
        null_metrics = dict.fromkeys(
            ("reference", "class_distance", "word_distance"), [None] * len(raw_texts)
        )
        return metrics | null_metrics | {"kept": ~base_failed}

    class_counts = count_character_classes(texts)
    normalized_words = _normalize_words(words.vocabulary)
    distances, within_thresholds = [], []
    for profile in profiles:
        bins = (
            pc.index_in(normalized_words, pa.array(profile.words, pa.binary()))
            .fill_null(len(profile.words))
            .to_numpy()
        )
        word_counts = count_cooccurrences(
            words.owner, bins[words.codes], (len(raw_texts), len(profile.word_shares))
        )
        class_distance = jensen_shannon_distance(class_counts, profile.class_shares)
        word_distance = jensen_shannon_distance(word_counts, profile.word_shares)
        distances.append((class_distance, word_distance))
        within_thresholds.append(
            (
                class_distance
                <= _adjust_threshold_for_length(thresholds.class_distance, class_counts)
            )
            & (
                word_distance
                <= _adjust_threshold_for_length(thresholds.word_distance, word_counts)
            )
        )
    within_thresholds = np.array(within_thresholds)
    distances = np.array(distances)
    nearest = (distances.sum(axis=1) + 2 * ~within_thresholds).argmin(axis=0)
    class_distance, word_distance = distances[nearest, :, np.arange(len(raw_texts))].T
    languages = pa.array([profile.lang for profile in profiles], pa.string())
    return metrics | {
        "reference": languages.take(pa.array(nearest, mask=base_failed)),
        "class_distance": pa.array(class_distance, mask=base_failed),
        "word_distance": pa.array(word_distance, mask=base_failed),
        "kept": ~base_failed & within_thresholds.any(axis=0),
    }


def apply_quality_rules(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts over the full ``text``, distances to the nearest ``reference`` profile, and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    Texts that are too short (including null or empty) or too repetitive are flagged ``base_failed``,
    get null distances and are not kept. Any other text is kept if both distances to at least one
    profile are within the thresholds, so its language tag need not be correct. If there are no
    profiles, only the base rule applies.

    Rows are evaluated independently, and ties between profiles go to the larger language.
    Other columns pass through unless an output column has the same name. Empty input gives empty output.
    Does not shuffle.
    """
    return with_struct_fields(
        docs,
        make_text_udf(
            lambda: lambda texts: _evaluate_texts(texts, profiles, thresholds),
            _METRICS_SCHEMA,
        )("text"),
    )


def evaluate_corpus_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    num_common_words: int = 24,
    main_share: float = 0.002,
) -> DataFrame:
    """Evaluate documents as in ``apply_quality_rules``, using profiles fitted on the same documents.

    Regardless of the number of languages, each text is compared only with its tagged language and the main
    languages (those with at least ``main_share`` of all words). The main profiles are sent to every task;
    the rest are joined to their documents by language.
    """
    main_profiles, minor_languages_df = _split_languages_by_share(
        aggregate_language_counts(docs, thresholds, num_common_words), main_share
    )
    if minor_languages_df.isEmpty():
        return apply_quality_rules(docs, main_profiles, thresholds)

    metrics_schema = StructType.fromDDL(_METRICS_SCHEMA)
    arrow_fields = list(to_arrow_type(metrics_schema))

    @F.arrow_udf(metrics_schema)
    def evaluate_batch(
        texts: pa.Array, lang_keys: pa.Array, lang_counts: pa.Array
    ) -> pa.Array:
        codes = pc.dictionary_encode(lang_keys, "encode").indices.to_numpy()
        results = []
        for code, first_idx in zip(*np.unique(codes, return_index=True)):
            profiles = (
                [
                    *main_profiles,
                    _build_language_profile(lang_counts[first_idx].as_py()),
                ]
                if lang_counts[first_idx].is_valid
                else main_profiles
            )
            for chunk in iter_text_chunks(texts.filter(codes == code)):
                results.append(
                    to_struct_array(
                        _evaluate_texts(chunk, profiles, thresholds), arrow_fields
                    )
                )
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(codes, kind="stable"))
        )

    join_key = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    minor_languages_df = materialise(
        minor_languages_df.select(join_key.alias("tag"), F.struct("*").alias("own"))
    )
    joined_df = pack_columns(docs, text="text", tag=join_key).join(
        minor_languages_df, "tag", "left"
    )
    joined_df = joined_df.withColumn(
        "measures", evaluate_batch.asNondeterministic()("text", "tag", "own")
    )
    return unpack_columns(
        joined_df, **{name: F.col("measures")[name] for name in metrics_schema.names}
    )
