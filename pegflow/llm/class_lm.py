"""Text scoring with a class-based bigram language model trained on the corpus itself.

P(word | previous) = P(class of word | class of previous) * P(word | its class), both with additive smoothing. Texts are
ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. Unknown words share one token.

The most frequent words, the *core*, are exchange-clustered on their exact bigram counts until convergence. All other
words then take one exchange step in parallel, based on the classes of all their neighbours in the corpus. The
vocabulary table can be any size: only the most frequent words are broadcast to tasks, and the rest are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from pegflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    find_runs,
    rebatch_by_bytes,
    slice_by_text_bytes,
)
from pegflow.llm.corpus import ROW_KEY, select_keyed_texts, save, join_findings
from pegflow.llm.exchange import (
    BOUNDARY,
    NUM_FIXED_CLASSES,
    RARE,
    compute_affinities,
    count_class_bigrams,
    exchange,
)
from pegflow.operators.skew import salted_join_with_totals
from pegflow.sources.scratch import MaterializedFrame, discard

_END_TOKEN = b""
# Placeholder in a class sequence for a word that has not been looked up yet.
_PENDING_CLASS = 255
_BATCH_BYTES = 4 << 20
_WORD_COUNT_BATCH_BYTES = 32 << 20
_TOKENS_PER_SHARD = 200_000
_NEIGHBOUR_COUNT_BATCH_BYTES = 1 << 19
_MAX_BROADCAST_WORD_BYTES = 64
_SEQUENCE_SCHEMA = "n_known long, log_counts double, classes binary"

_Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class ClassModelConfig:
    """Model hyperparameters. Words seen fewer than ``min_count`` times share a class with the unknown word.

    ``sent_words`` limits how many vocabulary words are broadcast to tasks and does not affect the result.
    """

    classes: int = 32
    core_words: int = 1_000
    min_count: int = 5
    smoothing: float = 0.1
    sent_words: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            not NUM_FIXED_CLASSES < self.classes <= _PENDING_CLASS
            or self.smoothing <= 0
            or self.core_words < 1
        ):
            raise ValueError("need 3 to 255 classes, positive smoothing and a core")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the token count of each text."""
    # Exactly one trailing space makes the split end in one empty string, which serves as the end-of-text token.
    trimmed = pc.ascii_rtrim_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    split = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, "", " "))
    )
    return split.flatten().view(pa.binary()), split.value_lengths().to_numpy()


def _lookup_token_indices(
    tokens: pa.Array, vocabulary: pa.Array, default: int
) -> np.ndarray:
    return pc.index_in(tokens, value_set=vocabulary).fill_null(default).to_numpy()


def _flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(bytearray().join(column.to_pylist()), np.uint8),
        pc.binary_length(column).to_numpy(),
    )


def _count_words(batches: _Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, pre-aggregated over several batches to reduce the rows returned to Spark."""
    buffer, buffered_bytes = [], 0
    for batch in chain(rebatch_by_bytes(batches, _BATCH_BYTES), [None]):
        if batch is not None:
            buffer.append(_tokenize(batch["text"])[0])
            buffered_bytes += buffer[-1].nbytes
        if buffer and (batch is None or buffered_bytes >= _WORD_COUNT_BATCH_BYTES):
            yield pa.record_batch(
                pc.value_counts(pa.chunked_array(buffer)).flatten(), ["word", "count"]
            )
            buffer, buffered_bytes = [], 0


def _top_frequent_words(counts_df: DataFrame, max_words: int) -> pa.RecordBatch:
    """Return up to ``max_words`` most frequent short words, using a count histogram to avoid collecting extra rows."""
    short_words_df = counts_df.filter(
        length("word").between(1, _MAX_BROADCAST_WORD_BYTES)
    )
    threshold, n_words = 0, 0
    # The histogram is small: N tokens have fewer than sqrt(2N) distinct counts.
    for count, n_tied in sorted(
        short_words_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if n_words >= max_words:
            break
        threshold, n_words = count, n_words + n_tied
    top_words = (
        short_words_df.filter(col("count") >= threshold)
        .orderBy(desc("count"), "word")
        .limit(max_words)
        .toArrow()
    )
    return pa.record_batch(
        [column.combine_chunks() for column in top_words.columns],
        top_words.column_names,
    )


def _count_bigrams(
    df: DataFrame, encode: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Return the bigram count matrix of the ``text`` column over ``size`` symbols. Each encoded text must end in 0."""

    def count_partition(batches: _Batches) -> Iterator[pa.RecordBatch]:
        bigrams = np.zeros((size, size), np.int64)
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            symbols = encode(batch["text"]).astype(np.int64)
            bigrams += np.bincount(
                np.roll(symbols, 1) * size + symbols, minlength=bigrams.size
            ).reshape(bigrams.shape)
        seen = bigrams.any(axis=1).nonzero()[0]
        yield pa.record_batch(
            [seen, to_binary_array(bigrams[seen].ravel(), np.full(len(seen), size))],
            ["first", "counts"],
        )

    def merge_counts(batches: _Batches) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["first"]] = sums.get(row["first"], 0) + np.frombuffer(
                row["counts"], np.int64
            )
        if sums:
            yield pa.record_batch(
                {
                    "first": list(sums),
                    "counts": [counts.tobytes() for counts in sums.values()],
                }
            )

    schema = "first long, counts binary"
    matrix = np.zeros((size, size), np.int64)
    for first, counts in (
        df.mapInArrow(count_partition, schema)
        .repartition("first")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        matrix[first] = np.frombuffer(counts, np.int64)
    return matrix


def _gather_neighbours(
    batches: _Batches, core: pa.Array, classes: np.ndarray, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the non-core words, their counts, and the left and right neighbour classes of each occurrence.

    Each batch emits one row per vocabulary shard instead of one per word, to reduce the rows returned to Spark.
    """
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        tokens, _ = _tokenize(batch["text"])
        token_classes = classes.astype(np.uint16)[
            _lookup_token_indices(tokens, core, RARE)
        ]
        non_core = (token_classes == RARE).nonzero()[0]
        encoded = tokens.take(non_core).dictionary_encode()
        shard_ids = (
            np.fromiter(
                map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
            )
            % shards
        ).astype(int)
        shard_order = np.argsort(shard_ids)
        word_ids = np.argsort(shard_order)[encoded.indices.to_numpy()]
        entries = np.sort(
            word_ids << 16
            | token_classes[non_core + 1] << 8
            | token_classes[non_core - 1]
        )
        counts = np.bincount(word_ids)
        shard_starts, shard_sizes = find_runs(shard_ids[shard_order])
        yield pa.record_batch(
            {
                "shard": shard_ids[shard_order[shard_starts]],
                "words": pc.binary_join(
                    to_list_array(encoded.dictionary.take(shard_order), shard_sizes),
                    b" ",
                ),
                "counts": to_binary_array(counts.astype("<i4"), shard_sizes),
                "neighbours": to_binary_array(
                    entries.astype("<u2"), np.add.reduceat(counts, shard_starts)
                ),
            }
        )


def _count_neighbour_classes(
    batches: Iterable[pa.RecordBatch], width: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a shard's words and their neighbour counts by class, left then right. Only the totals stay in memory."""
    words = pa.array([], pa.binary())
    totals = np.zeros((0, width), np.int64)
    for batch in batches:
        batch_words = pc.split_pattern(batch["words"].cast(pa.binary()), b" ").flatten()
        encoded = pa.concat_arrays([words, batch_words]).dictionary_encode()
        counts = _flatten_binary(batch["counts"])[0].view("<i4")
        neighbours = _flatten_binary(batch["neighbours"])[0]
        flat_indices = (
            np.repeat(encoded.indices.to_numpy()[len(words) :] * width, 2 * counts)
            + neighbours
        )
        flat_indices[1::2] += width // 2
        new_totals = np.bincount(
            flat_indices, minlength=len(encoded.dictionary) * width
        ).reshape(-1, width)
        new_totals[: len(words)] += totals
        words, totals = encoded.dictionary, new_totals
    return words, totals


def _choose_classes(
    batches: _Batches, gains: np.ndarray, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Assign each word to the class with the highest gain. Input rows must be sorted by shard."""
    shards = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch["shard"].to_numpy()), strict=True)
    )
    chunks = (
        rows[part]
        for rows in shards
        for part in slice_by_text_bytes(
            rows["neighbours"], _NEIGHBOUR_COUNT_BATCH_BYTES
        )
    )
    for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0]):
        words, neighbour_counts = _count_neighbour_classes(shard_chunks, len(gains))
        counts = neighbour_counts.sum(axis=1) // 2
        classes = np.full(len(words), RARE)
        classes[counts >= min_count] = (
            neighbour_counts[counts >= min_count].astype(float) @ gains
        ).argmax(axis=1)
        yield pa.record_batch([words, counts, classes], ["word", "count", "class"])


def learn_vocabulary(
    train_df: DataFrame, model: ClassModelConfig = ClassModelConfig()
) -> MaterializedFrame:
    """Return the ``count`` and ``class`` of each ``word`` in the binary ``text`` column. The empty word ends a text."""
    partial_counts_df = train_df.mapInArrow(_count_words, "word binary, count long")
    counts = save(
        partial_counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= model.min_count)
    )
    top_words = _top_frequent_words(counts.rows, model.core_words)["word"].cast(
        pa.binary()
    )
    counts.discard()

    # Words never contain a space, so a space is a safe placeholder for all non-core words.
    core = pa.concat_arrays([pa.array([_END_TOKEN, b" "]), top_words])
    bigrams = _count_bigrams(
        train_df,
        lambda texts: _lookup_token_indices(_tokenize(texts)[0], core, RARE),
        len(core),
    )
    classes = exchange(bigrams, model.classes)

    gather = partial(
        _gather_neighbours,
        core=core,
        classes=classes,
        shards=1 + int(bigrams.sum()) // _TOKENS_PER_SHARD,
    )
    neighbours_df = train_df.mapInArrow(
        gather, "shard long, words binary, counts binary, neighbours binary"
    )
    gains = compute_affinities(count_class_bigrams(bigrams, classes, model.classes))
    non_core_df = (
        neighbours_df.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_choose_classes, gains=gains, min_count=model.min_count),
            "word binary, count long, class long",
        )
    )
    core_df = train_df.sparkSession.createDataFrame(
        pa.table([core, bigrams.sum(axis=0), classes], non_core_df.columns)
    )
    observed_core_df = core_df.filter((col("count") > 0) & (col("class") != RARE))
    return save(non_core_df.union(observed_core_df))


def _encode(
    batches: _Batches, sent: pa.RecordBatch, smoothing: float
) -> Iterator[pa.RecordBatch]:
    """Encode texts as class sequences. Words not in ``sent`` count as unknown for now and are listed in ``pending``."""
    classes = np.append(sent["class"].to_numpy(), _PENDING_CLASS).astype(np.uint8)
    log_counts = np.log10(np.append(sent["count"].to_numpy(), 0) + smoothing)
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        tokens, sizes = _tokenize(batch["text"])
        token_ids = _lookup_token_indices(tokens, sent["word"], -1)
        offsets = sizes_to_offsets(sizes)
        missing = (token_ids < 0).nonzero()[0]
        missing_counts = np.diff(np.searchsorted(missing, offsets))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*ROW_KEY, "trains")},
                "n_known": sizes - missing_counts,
                "log_counts": np.add.reduceat(log_counts[token_ids], offsets[:-1]),
                "classes": to_binary_array(classes[token_ids], sizes),
                "pending": pc.binary_join(
                    to_list_array(tokens.take(missing), missing_counts), b" "
                ),
            }
        )


def _resolve_pending_classes(batches: _Batches) -> Iterator[pa.RecordBatch]:
    """Fill in pending classes from ``found``, each packed as 256 * index among the text's pending words + class."""
    for batch in batches:
        classes, sizes = _flatten_binary(batch["classes"])
        found = batch["found"].flatten().to_numpy()
        found_counts = batch["found"].value_lengths().fill_null(0).to_numpy()
        pending = (classes == _PENDING_CLASS).nonzero()[0]
        pending_offsets = np.searchsorted(pending, sizes_to_offsets(sizes)[:-1])
        classes[pending] = RARE
        classes[pending[np.repeat(pending_offsets, found_counts) + found // 256]] = (
            found % 256
        )
        yield batch.drop_columns(["classes", "found"]).append_column(
            "classes", to_binary_array(classes, sizes)
        )


def _build_class_sequences(
    texts_df: DataFrame, vocab_df: DataFrame, model: ClassModelConfig
) -> MaterializedFrame:
    """Compute each row's token classes, number of known tokens, and sum of log smoothed token counts."""
    boundary_batches = vocab_df.filter(col("class") == BOUNDARY).toArrow().to_batches()
    broadcast_vocab = _top_frequent_words(vocab_df, model.sent_words)
    broadcast_vocab = pa.concat_batches(
        [
            broadcast_vocab,
            *(batch.cast(broadcast_vocab.schema) for batch in boundary_batches),
        ]
    )
    schema = f"row_id long, row_hash long, trains boolean, {_SEQUENCE_SCHEMA}"
    encode = partial(_encode, sent=broadcast_vocab, smoothing=model.smoothing)
    encoded = texts_df.mapInArrow(encode, f"{schema}, pending binary")
    encoded = save(encoded.withColumn("draft", monotonically_increasing_id()))
    words = F.split(col("pending").cast("string"), " ").cast("array<binary>")
    pending_df = encoded.rows.filter(length("pending") > 0).select(
        "draft", posexplode(words).alias("at", "word")
    )
    matched_df = salted_join_with_totals(pending_df, vocab_df, ["word"], "count")
    packed_class = when(
        col("class") != RARE, col("at").cast("long") * 256 + col("class")
    ).alias("placed")
    # A text's words are spread across partitions, so map-side aggregation would only make the shuffle larger.
    by_text = (
        matched_df.select("draft", "count", packed_class)
        .repartition("draft")
        .groupBy("draft")
    )
    resolved_df = by_text.agg(
        F.count("*").alias("more_known"),
        F.sum(log10(1 + col("count") / model.smoothing)).alias("more_log_counts"),
        collect_list("placed").alias("found"),
    )
    merged_df = encoded.rows.join(resolved_df, "draft", "left").select(
        *ROW_KEY,
        "trains",
        (col("n_known") + zeroifnull("more_known")).alias("n_known"),
        (col("log_counts") + zeroifnull("more_log_counts")).alias("log_counts"),
        "classes",
        "found",
    )
    sequences = save(merged_df.mapInArrow(_resolve_pending_classes, schema))
    encoded.discard()
    return sequences


def _sum_transition_log_probs(
    batches: _Batches, log_steps: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        classes, sizes = _flatten_binary(batch["text"])
        log_probs = np.add.reduceat(
            log_steps[np.roll(classes, 1), classes], sizes_to_offsets(sizes)[:-1]
        )
        result = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(sizes, pa.int64())
        )
        yield result.append_column("log_steps", pa.array(log_probs))


def score_texts(
    docs: DataFrame,
    trains: Column | None = None,
    model: ClassModelConfig = ClassModelConfig(),
) -> DataFrame:
    """Train on the rows where ``trains`` is true (all rows by default) and score every row.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (log10 probability),
    ``perplexity``, and ``base_score`` (the score of a unigram baseline with the same smoothing). Null or empty texts
    have only the end-of-text token, and duplicate rows each count. With no training text, all scores are 0.
    """
    texts_df = select_keyed_texts(
        docs,
        (lit(True) if trains is None else coalesce(trains, lit(False))).alias("trains"),
    )
    vocabulary = learn_vocabulary(texts_df.filter("trains").select("text"), model)
    sequences = _build_class_sequences(texts_df, vocabulary.rows, model)
    sequences_df = sequences.rows.withColumnRenamed("classes", "text")

    token_counts = np.zeros(model.classes, np.int64)
    class_sizes = (np.arange(model.classes) == RARE).astype(np.int64)
    for word_class, count, n_words in (
        vocabulary.rows.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[word_class], class_sizes[word_class] = (
            count,
            class_sizes[word_class] + n_words,
        )
    # Empty classes get no probability mass, so the model sums to one over the vocabulary and the unknown word.
    smoothed_counts = token_counts + model.smoothing * class_sizes
    non_empty = class_sizes > 0
    bigrams = _count_bigrams(
        sequences_df.filter("trains").select("text"),
        lambda packed: _flatten_binary(packed)[0],
        model.classes,
    )
    transitions = (bigrams + model.smoothing) / (
        bigrams.sum(axis=1, keepdims=True) + model.smoothing * non_empty.sum()
    )
    log_steps = np.log10(transitions / np.where(non_empty, smoothed_counts, 1))

    schema = "row_id long, row_hash long, n_known long, log_counts double, n_tokens long, log_steps double"
    log_probs_df = sequences_df.drop("trains").mapInArrow(
        partial(_sum_transition_log_probs, log_steps=log_steps), schema
    )
    text_stats = save(log_probs_df.dropDuplicates(ROW_KEY))
    discard(vocabulary, sequences)

    def build_score_columns(stats: Column) -> dict[str, Column]:
        score = stats.log_counts + stats.log_steps
        return {
            "n_tokens": stats.n_tokens,
            "n_known": stats.n_known,
            "train_tokens": lit(int(token_counts.sum())).cast("long"),
            "base_score": stats.log_counts
            - stats.n_tokens * math.log10(smoothed_counts.sum()),
            "score": score,
            "perplexity": F.pow(lit(10.0), -score / stats.n_tokens),
        }

    return join_findings(docs, text_stats.rows, build_score_columns)
