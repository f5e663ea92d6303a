"""Working on a batch of texts inside a task, with Arrow and numpy."""

import unicodedata
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "stop",
    "shout",
    "quote",
    "symbol",
    "control",
)
_CATEGORY_TO_CLASS = {
    "Ll": 0,
    "Lu": 1,
    "Lt": 1,
    "L": 2,
    "M": 2,
    "N": 3,
    "Z": 4,
    "P": 7,
    "S": 8,
    "C": 9,
}
_CHARACTER_TO_CLASS = {
    **dict.fromkeys("\t\n\v\f\r", 4),
    **dict.fromkeys(".,;:?。，、", 5),
    "!": 6,
    **dict.fromkeys("#*%&@/\\_", 8),
    "\ufffd": 9,
}
_CHUNK_BYTES = 2**20

BatchFunction = Callable[[pa.Array], Mapping[str, object]]


def iter_chunks(values: pa.Array, sizes: np.ndarray) -> Iterator[pa.Array]:
    """Slices of about a megabyte, which bound a task's working memory. No value is ever cut."""
    part = np.cumsum(sizes + 64, dtype=np.int64) // _CHUNK_BYTES
    edges = [*np.flatnonzero(np.diff(part, prepend=-1)), len(values)]
    return (values[start:end] for start, end in pairwise(edges))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in chunks, with null as the empty text."""
    texts = texts.fill_null("") if texts.null_count else texts
    return iter_chunks(texts, pc.binary_length(texts).to_numpy())


def to_struct_array(
    found: Mapping[str, object], fields: list[pa.Field]
) -> pa.StructArray:
    """Columns by name as one array of structs."""
    return pa.StructArray.from_arrays(
        [pa.array(found[field.name], field.type) for field in fields], fields=fields
    )


def make_text_udf(
    start: Callable[[], BatchFunction], schema: str
) -> Callable[[Column | str], Column]:
    """A column function from a text to a struct.

    ``start`` runs once in each task and gives the function from a chunk of texts to the fields.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = start()
        for batch in batches:
            for texts in iter_text_chunks(batch):
                yield to_struct_array(compute(texts), fields)

    # The mark keeps the optimiser from running the function a second time below a filter on its result.
    return F.arrow_udf(apply, struct).asNondeterministic()


def as_bytes(strings: pa.Array) -> np.ndarray:
    """The strings as Python bytes, whether or not they are valid UTF-8."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def as_strings(strings: pa.Array) -> list[str]:
    """The strings as Python strings, with U+FFFD for bytes that are not UTF-8."""
    return [raw.decode(errors="replace") for raw in as_bytes(strings)]


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of the values as lists."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """For consecutive runs of the given lengths, each element's place in its own run."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def count_cooccurrences(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """A matrix of how often each row occurs with each column."""
    return np.bincount(
        rows * shape[1] + columns, minlength=shape[0] * shape[1]
    ).reshape(shape)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    return _CHARACTER_TO_CLASS.get(
        character, _CATEGORY_TO_CLASS.get(category, _CATEGORY_TO_CLASS[category[0]])
    )


def count_character_classes(strings: pa.Array) -> np.ndarray:
    """For each string, its number of code points in each of ``CHARACTER_CLASSES``."""
    decoded = as_strings(strings)
    points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    present = np.flatnonzero(np.bincount(points))
    classes = np.zeros(points.max(initial=0) + 1, np.uint8)
    classes[present] = [_classify_character(chr(point)) for point in present]
    owner = np.repeat(np.arange(len(decoded)), np.fromiter(map(len, decoded), np.int64))
    return count_cooccurrences(
        owner, classes[points], (len(decoded), len(CHARACTER_CLASSES))
    )


class TokenizedTexts:
    """The words of several texts, end to end: each one's ``owner`` text and its code in ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten()
        real = pc.binary_length(words).to_numpy() > 0
        encoded = (words if real.all() else words.filter(real)).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.owner = pc.list_parent_indices(split).to_numpy()[real]
        self.counts = np.bincount(self.owner, minlength=len(texts))

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """A whole number for each word, added up for each text."""
        return np.bincount(self.owner, values, len(self.counts)).astype(np.int64)

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Whether each word lies in a window of ``width`` words that its text has twice or more."""
        starts = np.flatnonzero(
            positions_within_runs(self.counts) + width <= self.counts[self.owner]
        )
        window = self.owner[starts]
        # A window can only repeat if its beginning does, so each further word leaves fewer to look at.
        for step in range(width):
            window = pd.factorize(
                window * len(self.vocabulary) + self.codes[starts + step]
            )[0]
            again = np.bincount(window)[window] > 1
            starts, window = starts[again], window[again]
        covered = np.zeros(len(self.codes), bool)
        for step in range(width):
            covered[starts + step] = True
        return covered
