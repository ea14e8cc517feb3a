"""Byte-level BPE encoding with a lexicon of the corpus's frequent words.

The words that occur most often are compiled into a minimal acyclic transducer: an
automaton that shares beginnings and endings, whose arcs carry numbers that add up to the
word's place in a table of id sequences. It lies in one file that every executor fetches
once and maps into memory, so all workers of a machine share it. Words outside the lexicon
are merged by the tokenizer itself, so ids never depend on what the lexicon holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.text_words import bounded_slices, in_text_order, split_words, word_encoder
from vitalflow.session import new_work_dir

MOST_WORDS = 1 << 16
LONGEST_WORD = 64
TABLES = ("arcs", "targets", "numbers", "final", "id_starts", "ids")


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """A minimal automaton of distinct ascending words.

    ``arcs`` holds state * 256 + byte in ascending order, with the ``targets`` they lead to
    and the ``numbers`` that sum up to a word's place in ``words`` along its path."""
    finals, arcs, reached = [], [], []  # of finished states: whether a word ends, arcs, words from here on
    known: dict[tuple, int] = {}

    def finish(is_final: bool, out: list[tuple[int, int]]) -> int:
        state = known.setdefault((is_final, *out), len(finals))
        if state == len(finals):
            finals.append(is_final)
            arcs.append(out)
            reached.append(is_final + sum(reached[target] for _, target in out))
        return state

    open_states: list[list] = [[False, []]]  # along the last word: [whether a word ends, arcs]
    last = b""
    for word in [*words, None]:
        shared = 0
        if word is not None:
            while shared < min(len(last), len(word)) and last[shared] == word[shared]:
                shared += 1
        while len(open_states) - 1 > shared:
            state = finish(*open_states.pop())
            open_states[-1][1].append((last[len(open_states) - 1], state))
        if word is not None:
            open_states += [[False, []] for _ in word[shared:]]
            open_states[-1][0] = True
            last = word
    start = finish(*open_states[0])
    # The start state is the last one made; states count down from it, so it becomes 0.
    flat = [(start - state, byte, start - target, before) for state, out in enumerate(arcs) for (byte, target), before in zip(out, _before(finals[state], out, reached))]
    table = np.array(sorted(flat), np.int64).reshape(-1, 4)
    return {"arcs": table[:, 0] * 256 + table[:, 1], "targets": table[:, 2], "numbers": table[:, 3], "final": np.array(finals[::-1], np.int64)}


def _before(is_final: bool, out: list[tuple[int, int]], reached: list[int]) -> list[int]:
    """For each arc, how many of the state's words come before those that it leads to."""
    sizes = [int(is_final), *(reached[target] for _, target in out)]
    return np.cumsum(sizes)[:-1].tolist()


def places_of(lexicon: dict[str, np.ndarray], words: pa.Array) -> np.ndarray:
    """The place of each word (large binary) in the lexicon, -1 for words it lacks."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    place = np.full(len(words), -1)
    which, state, number, at = np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), offsets[:-1]
    while len(which):
        done = at == offsets[1:][which]
        ended = done & (lexicon["final"][state] == 1)
        place[which[ended]] = number[ended]
        which, state, number, at = (x[~done] for x in (which, state, number, at))
        if not len(which) or not len(lexicon["arcs"]):
            break
        arc = state * 256 + data[at]
        found = np.minimum(np.searchsorted(lexicon["arcs"], arc), len(lexicon["arcs"]) - 1)
        some = lexicon["arcs"][found] == arc
        found = found[some]
        which, state, number, at = which[some], lexicon["targets"][found], number[some] + lexicon["numbers"][found], at[some] + 1
    return place


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word, with the space before it, occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (whole.column(0)[part] for whole in batches for part in bounded_slices(whole.column(0))):
            words, _ = split_words(texts)
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary.cast(pa.binary()), pa.array(n)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _share_file(spark: SparkSession, content: bytes) -> str:
    """Write a file to the shared folder and have every executor fetch it; its name."""
    name = f"lexicon-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def build_lexicon(docs: DataFrame, tokenizer_file: str, text: str = "text", most_words: int = MOST_WORDS) -> str:
    """Compile the ``most_words`` most frequent words of all texts with their ids; returns
    the name of the file that executors fetch.

    Words rarer than one in 16 * ``most_words`` bytes are not considered, so no more than
    16 * ``most_words`` words ever reach the driver, whatever the size of the corpus."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    common = (F.octet_length("word") <= LONGEST_WORD) & (F.col("n") * (16 * most_words) >= size)
    frequent = count_words(docs, text).filter(common).orderBy(F.desc("n"), "word").limit(most_words)
    words = sorted(bytes(r["word"]) for r in frequent.select("word").collect())
    ids, counts = word_encoder(tokenizer_file).encode(pa.array(words, pa.large_binary()))
    lexicon = compile_words(words) | {"id_starts": np.concatenate([[0], np.cumsum(counts)]), "ids": ids}
    sizes = np.array([len(lexicon[name]) for name in TABLES])
    return _share_file(docs.sparkSession, b"".join(np.asarray(x, "<i8").tobytes() for x in (sizes, *(lexicon[name] for name in TABLES))))


@cache
def _mapped(name: str) -> dict[str, np.ndarray]:
    """The lexicon's tables in the memory-mapped file."""
    numbers = np.memmap(SparkFiles.get(name), "<i8", "r")
    ends = len(TABLES) + np.cumsum(numbers[: len(TABLES)])
    return {table: numbers[end - size : end] for table, end, size in zip(TABLES, ends, numbers)}


def _encoded(texts: pa.Array, lexicon: str, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and where each text's begin and end."""
    encoder, known = word_encoder(tokenizer_file), _mapped(lexicon)
    words, firsts = split_words(texts)
    place = places_of(known, words.dictionary)
    unseen = place < 0
    merged, merged_counts = encoder.encode(words.dictionary.filter(pa.array(unseen)))
    # Ids of unseen words lie behind the lexicon's.
    starts, counts = np.empty(len(place), np.int64), np.empty(len(place), np.int64)
    starts[~unseen] = known["id_starts"][place[~unseen]]
    counts[~unseen] = known["id_starts"][place[~unseen] + 1] - starts[~unseen]
    starts[unseen], counts[unseen] = len(known["ids"]) + np.cumsum(merged_counts) - merged_counts, merged_counts
    return in_text_order(words, firsts, np.concatenate([known["ids"].astype("<u4"), merged]), counts, starts)


def _decoded(ids: np.ndarray, edges: np.ndarray, tokenizer_file: str) -> pa.Array:
    """The texts whose ids lie between neighbouring edges."""
    data, ends = word_encoder(tokenizer_file).bytes_of(ids)
    texts = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(ends[edges]), pa.py_buffer(data)])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def encode(docs: DataFrame, lexicon: str, tokenizer_file: str, key: str = "doc_id", text: str = "text", with_decoded: bool = False) -> DataFrame:
    """(key, ids) of every row: the ids of its whole text as little-endian unsigned 32-bit
    numbers (binary), equal to the tokenizer's own without truncation, padding or added
    special tokens. Null is an empty text. ``lexicon`` is what ``build_lexicon`` returned.

    ``with_decoded`` adds ``decoded``, the text decoded from the ids, to prove the round
    trip without a second pass. Other columns are not read.
    """
    rows = docs.select(F.col(key), F.col(text))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole[part] for whole in batches for part in bounded_slices(whole.column(1))):
            ids, edges = _encoded(batch.column(1), lexicon, tokenizer_file)
            binary = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(edges * 4), pa.py_buffer(ids)]).cast(pa.binary())
            decoded = [_decoded(ids, edges, tokenizer_file)] if with_decoded else []
            yield pa.RecordBatch.from_arrays([batch.column(0), binary, *decoded], [key, "ids", *(["decoded"] if with_decoded else [])])

    return rows.mapInArrow(encode_batches, f"`{key}` {dict(rows.dtypes)[key]}, ids binary{', decoded string' if with_decoded else ''}")


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text that ids from ``encode`` stand for, special tokens included. Bytes that are
    no UTF-8 become U+FFFD; null gives an empty text."""

    def decode_part(part: pa.Array) -> pa.Array:
        numbers = part.cast(pa.large_binary()).fill_null(b"")
        edges = np.frombuffer(numbers.buffers()[1], np.int64)[numbers.offset : numbers.offset + len(numbers) + 1] // 4
        return _decoded(np.frombuffer(numbers.buffers()[2] or b"", "<u4")[edges[0] : edges[-1]], edges - edges[0], tokenizer_file)

    @F.arrow_udf("string")
    def decode_ids(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.string()), *(decode_part(batch[part]) for part in bounded_slices(batch))])

    return decode_ids(ids)
