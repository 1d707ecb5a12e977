"""Co-locate identical sliding windows of a corpus in one task, without shuffling a row per window.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. Identical windows therefore
have identical anchors. Adjacent windows usually share an anchor, and together they form an excerpt. Spark first
counts anchors on narrow rows, then fetches text only for excerpts whose anchor is repeated. Identical excerpts are
deduplicated to one row with aggregate statistics. A search over all excerpts of an anchor therefore covers every
occurrence of their windows.

A skewed anchor, with too many distinct excerpts for one task (such as a line of boilerplate), is split recursively:
its excerpts are treated as a new corpus and regrouped by longer anchors. At the last level the anchor is the whole
window, which has only one distinct excerpt. Every group is thus bounded in size and no window is missed.

Periodic text, such as a run of spaces, produces the same excerpt many times. It is run-length encoded as one row with
the repeat count and the distance from the first occurrence to the last, so it costs no more than ordinary text.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from pitchledger.distributed.batches import (
    map_batches,
    map_group_batches,
    batch_by_weight,
    find_run_starts,
)
from pitchledger.distributed.sizing import spread
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns, struct_expr, with_columns
from pitchledger.llm.documents import (
    DOC_KEY,
    CheckpointStore,
    pack_with_key,
    select_keyed_text,
)
from pitchledger.llm.hashing import doubling_steps, window_hashes, word_hashes

MAX_EXCERPTS_PER_ANCHOR = 4_000

_EXCERPT_KEY = ["anchor", "content"]
_DUPLICATE_AGGREGATES = {
    "copies": "sum(copies)",
    "first_doc": "min(first_doc)",
    "last_doc": "max(last_doc)",
}
_POSITION_COLUMNS = ["offset", "size", "lead"]
_NARROWING_FACTOR = 16
# Pack a span into one long: start in the high bits, size in the low. Using stop would make nearby spans' JVM hashes collide.
_PACKED_SPAN = "shiftleft(bigint(start), 32) + (stop - start)"
_WINDOWS_PER_CHUNK = 2**18
_ROWS_PER_BATCH = 20_000
_MIN_RUN_LENGTH = 8
_POSITION_MASK = np.uint64(2**32 - 1)


class Tokenizer(NamedTuple):
    """Functions that split UTF-8 text into tokens, encode the tokens as integers, and join them back into text."""

    split: Callable[[bytes], Sequence]
    number: Callable[[Sequence], np.ndarray]
    join: Callable[[Sequence], bytes]
    separator: bytes


BYTE_TOKENIZER = Tokenizer(bytes, partial(np.frombuffer, dtype=np.uint8), bytes, b"")
WORD_TOKENIZER = Tokenizer(bytes.split, word_hashes, b" ".join, b" ")


@dataclass(frozen=True)
class WindowSearch:
    """Finds repeated windows of ``length`` tokens in a corpus.

    ``search`` receives a table of about ``lot_rows`` distinct excerpts; an anchor is never split across tables. Each
    row has the text (``data``), the number of tokens before the anchor (``lead``), the occurrence count (``copies``),
    and the ``first_doc`` and ``last_doc`` containing the excerpt. It returns spans: the excerpt's ``row`` index,
    ``start`` and ``stop`` offsets within it, and the first document containing the span's text (``since``).
    ``recurs`` is a SQL predicate on the same occurrence statistics, aggregated per anchor. Anchors that fail it are
    not searched.
    """

    alphabet: Tokenizer
    length: int
    recurs: str
    search: Callable[[pa.Table], dict]
    lot_rows: int
    max_anchor_excerpts: int

    def find(self, docs: DataFrame, condition: str = "true") -> DataFrame:
        """Return the key, ``spans`` and ``covered`` token count of each document with spans matching ``condition``."""
        corpus = select_keyed_text(docs).select(
            *DOC_KEY,
            *named_columns(
                data="binary(text)", copies="1L", first_doc="doc", last_doc="doc"
            ),
        )
        texts = pack_with_key(docs).select(
            *DOC_KEY, *named_columns(data="binary(row.text)")
        )
        start = "shiftright(span, 32)"
        stop = f"greatest(shiftright(span, 32) + span % {2**32}, so_far.stop)"
        merge_expr = struct_expr(
            stop=stop,
            symbols=f"so_far.symbols + {stop} - greatest({start}, so_far.stop)",
        )
        covered_expr = f"aggregate(spans, {struct_expr(stop='0L', symbols='0L')}, (so_far, span) -> {merge_expr}).symbols"
        with CheckpointStore(docs.sparkSession, "excerpts") as checkpoints:
            # An anchor one sixth of the window length rarely matches by chance and still produces long excerpts.
            spans = self._spans(
                corpus, texts, self.length - self.length // 6, checkpoints
            ).where(condition)
            spans_by_doc = spans.groupBy(*DOC_KEY).agg(
                *named_columns(spans=f"sort_array(collect_set({_PACKED_SPAN}))")
            )
            return with_columns(
                CheckpointStore(docs.sparkSession, "spans").keep(spans_by_doc),
                covered=covered_expr,
            )

    def remove(self, docs: DataFrame, condition: str = "true") -> DataFrame:
        """Remove the spans matching ``condition``, returning each input ``row`` with its key and a ``cut`` struct.

        ``cut`` holds the original token count (``symbols``), the merged ``spans`` that were removed and the
        remaining bytes (``kept``).
        """
        result_schema = StructType.fromDDL(
            "symbols long, spans array<struct<start long, stop long>>, kept binary"
        )
        remove_spans_udf = arrow_udf(
            _make_span_remover(self.alphabet, to_arrow_type(result_schema)),
            result_schema,
        )
        joined = spread(pack_with_key(docs), *DOC_KEY, sized_by=docs).join(
            self.find(docs, condition), DOC_KEY, "left"
        )
        return joined.select(
            *DOC_KEY,
            "row",
            remove_spans_udf(expr("binary(coalesce(row.text, ''))"), "spans").alias(
                "cut"
            ),
        )

    def _spans(
        self,
        corpus: DataFrame,
        texts: DataFrame,
        choices: int,
        checkpoints: CheckpointStore,
    ) -> DataFrame:
        """Return the spans found in each text of ``corpus``, using ``choices`` candidate anchor positions per window."""
        schema_fields = [
            f"{name} long" for name in [*DOC_KEY, *_DUPLICATE_AGGREGATES, *_EXCERPT_KEY]
        ]
        schema_fields += [f"{name} int" for name in [*_POSITION_COLUMNS, "reach"]]
        locate_fn = partial(
            _locate, alphabet=self.alphabet, length=self.length, choices=choices
        )
        with CheckpointStore(corpus.sparkSession, "anchors") as anchor_checkpoints:
            occurrences = anchor_checkpoints.keep(
                map_batches(corpus, locate_fn, ", ".join(schema_fields))
            )
            repeated_anchors = (
                occurrences.groupBy("anchor")
                .agg(*named_columns(**_DUPLICATE_AGGREGATES))
                .where(self.recurs)
                .select("anchor")
            )
            occurrences = checkpoints.keep(
                skew_join(occurrences, repeated_anchors, ["anchor"])
            )

        excerpts, metrics = checkpoints.keep_and_measure(
            self._fetch(occurrences, texts, choices), crowded="any(crowded)"
        )
        excerpt_spans = map_group_batches(
            excerpts.where("NOT crowded"),
            "anchor",
            partial(_search_batch, search=self.search),
            "anchor long, content long, start int, stop int, since long",
            self.lot_rows,
        )
        if metrics["crowded"]:
            skewed = excerpts.where("crowded").select(
                *named_columns(doc="anchor", mark="content"),
                "data",
                *_DUPLICATE_AGGREGATES,
            )
            skewed_spans = self._spans(
                skewed,
                skewed.select(*DOC_KEY, "data"),
                max(choices // _NARROWING_FACTOR, 1),
                checkpoints,
            )
            excerpt_spans = excerpt_spans.unionByName(
                skewed_spans.withColumnsRenamed({"doc": "anchor", "mark": "content"})
            )
        doc_spans = skew_join(occurrences, excerpt_spans, _EXCERPT_KEY)
        # Repeats in periodic text are less than a window apart, so their spans merge into one.
        return doc_spans.select(
            *DOC_KEY,
            "since",
            *named_columns(start="offset + start", stop="offset + reach + stop"),
        )

    def _fetch(
        self, occurrences: DataFrame, texts: DataFrame, choices: int
    ) -> DataFrame:
        """Return one row per distinct excerpt with its ``data``, flagged ``crowded`` if its anchor must be split."""
        example_expr = f"min(struct({', '.join([*DOC_KEY, *_POSITION_COLUMNS])}))"
        excerpts = occurrences.groupBy(*_EXCERPT_KEY).agg(
            *named_columns(**_DUPLICATE_AGGREGATES, example=example_expr)
        )
        skewed_anchors = occurrences.groupBy("anchor").agg(
            *named_columns(excerpts="count(DISTINCT content)")
        )
        skewed_anchors = skewed_anchors.where(
            f"excerpts > {self.max_anchor_excerpts} AND {choices} > 1"
        )
        to_fetch = skew_join(excerpts, skewed_anchors, ["anchor"], "left").select(
            "*", "example.*"
        )
        fields = ", ".join(
            [*_EXCERPT_KEY, *_DUPLICATE_AGGREGATES, *_POSITION_COLUMNS, "crowded"]
        )
        excerpts_by_doc = (
            with_columns(to_fetch, crowded="excerpts IS NOT NULL")
            .groupBy(*DOC_KEY)
            .agg(*named_columns(wanted=f"collect_list(struct({fields}))"))
        )
        schema = (
            excerpts_by_doc.schema["wanted"].dataType.elementType.toNullable().toDDL()
        )
        extract_fn = partial(_extract_excerpts, alphabet=self.alphabet)
        return map_batches(
            skew_join(texts, excerpts_by_doc, DOC_KEY),
            extract_fn,
            f"{schema}, data binary",
        )


def _locate(
    batches: Iterator[pa.RecordBatch], alphabet: Tokenizer, length: int, choices: int
) -> Iterator[dict]:
    """Yield batches with one narrow row (position and hashes, no text) per excerpt of each document."""

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row, data in enumerate(batch["data"]):
            tokens = alphabet.number(alphabet.split(data.as_py()))
            for chunk_start in range(0, len(tokens) - length + 1, _WINDOWS_PER_CHUNK):
                offset, *rest = _compute_excerpts(
                    tokens[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1],
                    length,
                    choices,
                )
                yield np.array([np.full(len(offset), row), chunk_start + offset, *rest])

    for batch in batches:
        for chunks in batch_by_weight(
            iter_chunks(batch), lambda chunk: chunk.shape[1], _ROWS_PER_BATCH
        ):
            row_indices, *columns, repeat_counts = np.concatenate(chunks, axis=1)
            doc_columns = {
                name: batch[name].take(row_indices)
                for name in [*DOC_KEY, *_DUPLICATE_AGGREGATES]
            }
            doc_columns["copies"] = doc_columns["copies"].to_numpy() * repeat_counts
            yield doc_columns | dict(
                zip([*_POSITION_COLUMNS, *_EXCERPT_KEY, "reach"], columns)
            )


def _compute_excerpts(
    tokens: np.ndarray, length: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return the offset, size, lead, anchor hash, content hash, reach and repeat count of each excerpt.

    Detected runs of identical excerpts collapse to one entry. Ties between anchors in a window go to the leftmost.
    """
    hashes = window_hashes(tokens, length - choices + 1)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(choices):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    starts = find_run_starts(minimizers)
    stops = np.append(starts[1:], len(minimizers)) + length - 1
    anchor_offsets = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
    run_starts = np.flatnonzero(
        ~_equals_previous_excerpt(tokens, starts, stops - starts, length)
    )
    repeat_counts = np.append(run_starts[1:], len(starts)) - run_starts
    reach = starts[run_starts + repeat_counts - 1] - starts[run_starts]
    starts, stops, anchor_offsets, view = (
        starts[run_starts],
        stops[run_starts],
        anchor_offsets[run_starts],
        tokens.data,
    )
    content_hashes = np.array(
        [xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), stops.tolist())],
        np.uint64,
    )
    key_columns = hashes[anchor_offsets].view(np.int64), content_hashes.view(np.int64)
    return (
        starts,
        stops - starts,
        anchor_offsets - starts,
        *key_columns,
        reach,
        repeat_counts,
    )


def _equals_previous_excerpt(
    tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of excerpts known to equal the previous one. Only long runs of equal size are worth comparing."""
    is_repeat = np.zeros(len(starts), bool)
    run_bounds = np.append(find_run_starts(sizes), len(starts))
    for run_index in np.flatnonzero(
        run_bounds[1:] - run_bounds[:-1] >= _MIN_RUN_LENGTH
    ):
        first, end = run_bounds[run_index : run_index + 2]
        size = sizes[first]
        segment = tokens[starts[first] : starts[end - 1] + sizes[first]]
        period = size - length + 1
        offsets = starts[first : end - 1] - starts[first]
        mismatch_counts = np.append(0, np.cumsum(segment[period:] != segment[:-period]))
        is_repeat[first + 1 : end] = (
            mismatch_counts[offsets + size] == mismatch_counts[offsets]
        )
    return is_repeat


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], alphabet: Tokenizer
) -> Iterator[dict]:
    """Extract the ``wanted`` excerpts of each text. Duplicate rows are adjacent after the join and are skipped."""

    def iter_doc_excerpts() -> Iterator[tuple[pa.StructArray, list[bytes]]]:
        previous_key = None
        for batch in batches:
            keys = zip(*(batch[name].to_pylist() for name in DOC_KEY))
            for key, data, wanted in zip(keys, batch["data"], batch["wanted"]):
                if key != previous_key:
                    tokens, metadata = alphabet.split(data.as_py()), wanted.values
                    bounds = zip(
                        *(
                            metadata.field(name).to_numpy().tolist()
                            for name in ("offset", "size")
                        )
                    )
                    yield metadata, [
                        alphabet.join(tokens[offset : offset + size])
                        for offset, size in bounds
                    ]
                previous_key = key

    for doc_batch in batch_by_weight(
        iter_doc_excerpts(), lambda doc: len(doc[1]), _ROWS_PER_BATCH
    ):
        metadata = pa.concat_arrays([metadata for metadata, _ in doc_batch])
        yield dict(
            zip(metadata.type.names, metadata.flatten()),
            data=[data for _, texts in doc_batch for data in texts],
        )


def _search_batch(excerpts: pa.Table, search: Callable[[pa.Table], dict]) -> dict:
    spans = search(excerpts)
    return spans | {name: excerpts[name].take(spans["row"]) for name in _EXCERPT_KEY}


def _make_span_remover(
    alphabet: Tokenizer, result_type: pa.DataType
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build a function that merges each text's sorted, packed spans and removes them from the text."""

    def remove_from_text(data: bytes, spans: pa.Array | None) -> tuple:
        tokens, merged = alphabet.split(data), []
        for span in [] if spans is None else spans.to_numpy().tolist():
            start, size = divmod(span, 2**32)
            stop = start + size
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
            else:
                merged.append((start, stop))
        bounds = [0, *(bound for span in merged for bound in span), len(tokens)]
        remaining = [
            alphabet.join(tokens[a:b])
            for a, b in zip(bounds[::2], bounds[1::2])
            if a < b
        ]
        return len(tokens), merged, alphabet.separator.join(remaining)

    def remove_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_from_text(text.as_py(), text_spans.values)
                for text, text_spans in zip(data, spans)
            ],
            result_type,
        )

    return remove_spans
