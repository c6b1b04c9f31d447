"""Splittable reader for CSV records whose quoted fields span multiple lines.

Spark's ``multiLine`` reader cannot split a file, because parsing a line depends on whether it starts inside
quotes. This reader computes each split's record boundaries for both initial quote states, then resolves the
actual state from per-split summaries. A second scan assembles the records within each split. Only *ragged*
files, in which a multiline record reaches a split boundary, are read again to shuffle their multiline records.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from bidledger.functions.csv_text import ends_inside_quotes, is_blank, split_fields
from bidledger.operators.joins import SizedTable, sized_join
from bidledger.sources.line_tables import bind_fields
from bidledger.sources.raw_zone import scan_raw_zone, split_id

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_BEFORE_SPLIT = -1
_ENTRY_STATE_COLUMNS = ("split", "open", "record")


def read_multiline(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Read each record as ``file_path`` and the 138 typed columns, preserving line breaks inside quotes."""
    records = assemble_records(spark, raw_zone).withColumn(
        "fields", split_fields(F.col("record_text"))
    )
    return bind_fields(records, keep=["file_path"])


def assemble_records(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Return each record's ``file_path`` and ``record_text``, with its lines joined by LF.

    Split boundaries must match across scans. By default they depend on the number of cores, which changes when
    an executor is lost, so this pins the session's ``spark.sql.files.minPartitionNum`` if it is unset.
    """
    spark.conf.set(
        _MIN_PARTITIONS_CONF,
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism,
    )
    lines = scan_raw_zone(spark, raw_zone)
    text = F.col("line_text")
    entry_states, ragged_files = _find_entry_states_and_ragged_files(lines)
    if ragged_files is None:
        annotated_lines = ragged_lines = entry_states.join(
            _with_record_boundaries(lines), ["split"], "left"
        )
    else:
        is_ragged = F.col("file_uri").isin(ragged_files)
        annotated_lines = entry_states.join(
            _with_record_boundaries(lines, join_where=~is_ragged), ["split"], "left"
        )
        # Scanning fewer files may change the split boundaries, so recompute the entry states.
        rescanned = _with_record_boundaries(lines.filter(is_ragged))
        ragged_lines = sized_join(
            rescanned,
            _resolve_split_entry_states(rescanned).select(*_ENTRY_STATE_COLUMNS),
            ["split"],
            "left",
        )

    starts_in_quotes = F.coalesce(
        "open", F.raise_error("The files or the size of splits changed during the read")
    )
    record_start = F.when(starts_in_quotes, F.col("if_open")).otherwise(
        F.col("if_closed")
    )
    is_single_line = (record_start == F.col("line")) & ~F.col("opens")
    local_records = annotated_lines.filter(
        (is_single_line & ~is_blank(text)) | F.col("joined").isNotNull()
    )

    record_key = F.when(record_start == _BEFORE_SPLIT, F.col("record")).otherwise(
        F.struct("split", record_start.alias("first"))
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("part", "split_start", "line", "line_text"))
    )
    shuffled_records = ragged_lines.filter(~is_single_line).groupBy(
        "file_path", record_key.alias("record")
    )
    shuffled_records = shuffled_records.agg(
        F.array_join(sorted_lines["line_text"], "\n").alias("record_text")
    ).drop("record")
    return shuffled_records.union(
        local_records.select(
            "file_path", F.coalesce(F.col("joined").cast("string"), text)
        )
    )


def _find_entry_states_and_ragged_files(
    lines: DataFrame,
) -> tuple[SizedTable, list[str] | None]:
    """Find each split's entry state and the URIs of ragged files or file parts in a single scan.

    Reading ragged files separately takes two scans of them. If they contain most of the lines, one scan of
    all files is cheaper, so None is returned instead of the list.
    """
    observation = Observation()
    is_ragged = F.col("ragged")
    observed = _resolve_split_entry_states(_with_record_boundaries(lines)).observe(
        observation,
        F.collect_set(F.when(is_ragged, F.col("file_uri"))).alias("files"),
        (2 * F.sum(F.when(is_ragged, F.col("lines"))) > F.sum("lines")).alias(
            "hold_most"
        ),
    )
    entry_states = SizedTable(observed.select(*_ENTRY_STATE_COLUMNS))
    return entry_states, (
        None if observation.get["hold_most"] else observation.get["files"]
    )


def _with_record_boundaries(
    lines: DataFrame, join_where: Column | bool = False
) -> DataFrame:
    """Add ``split``, quote flags and record boundaries. Populate ``joined`` only where ``join_where`` is true."""
    text = F.col("line_text")
    flagged_lines = lines.withColumns(
        {
            "split": split_id(),
            "opens": ends_inside_quotes(text, starts_inside=False),
            "stays_open": ends_inside_quotes(text, starts_inside=True),
        }
    )
    # Cast to binary because files may contain invalid UTF-8.
    line_bytes = F.when(F.lit(join_where), text.cast("binary"))
    boundaries_udf = F.arrow_udf(
        _compute_record_boundaries,
        "line long, if_closed long, if_open long, joined binary",
    ).asNondeterministic()
    annotated_lines = flagged_lines.withColumn(
        "trace",
        boundaries_udf("split", "split_start", "opens", "stays_open", line_bytes),
    )
    return annotated_lines.select("*", "trace.*").filter(
        (F.col("line") > 0) | (F.col("split_start") > 0)
    )


def _compute_record_boundaries(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield each line's index within its split and its record's start index for both initial quote states.

    File headers do not affect the quote state. Line text is supplied only for splits that contain complete
    records. In those splits, ``joined`` holds the full text of each multiline record on its last line.
    """
    current_split = None
    for *input_columns, texts in batches:
        line_indices, if_closed, if_open, joined = [], [], [], [None] * len(texts)
        for row_index, (split, split_start, opens, stays_open) in enumerate(
            zip(*(column.to_pylist() for column in input_columns))
        ):
            if split != current_split:
                current_split = split
                line_index = 0
                pending_starts = [None, _BEFORE_SPLIT]
                line_buffer = []
            line_indices.append(line_index)
            for entry_state, record_starts in enumerate((if_closed, if_open)):
                is_continuation = pending_starts[entry_state] is not None
                record_starts.append(
                    pending_starts[entry_state] if is_continuation else line_index
                )
                if line_index or split_start:
                    pending_starts[entry_state] = (
                        record_starts[-1]
                        if (stays_open if is_continuation else opens)
                        else None
                    )
            ends_in_quotes = pending_starts[0] is not None
            if (line_buffer or ends_in_quotes) and texts[row_index].is_valid:
                line_buffer.append(texts[row_index].as_py())
                if not ends_in_quotes:
                    joined[row_index], line_buffer = b"\n".join(line_buffer), []
            line_index += 1
        output_columns = [
            pa.array(indices, pa.int64())
            for indices in (line_indices, if_closed, if_open)
        ]
        output_columns.append(pa.array(joined, texts.type))
        yield pa.StructArray.from_arrays(
            output_columns, ["line", "if_closed", "if_open", "joined"]
        )


def _resolve_split_entry_states(annotated_lines: DataFrame) -> DataFrame:
    """Determine whether each ``split`` starts inside quotes (``open``) and, if so, which ``record`` it continues.

    A split either preserves the quote state, toggles it, or resets it to a fixed value. The entry state is
    therefore the state after the last reset, inverted once per subsequent toggle. Each row also includes the
    split's line count (``lines``), its ``file_uri``, and whether that file is ``ragged``.
    """

    def ends_in_quotes(record_start_col: str) -> Column:
        starts_record = F.col(record_start_col) == F.col("line")
        return F.max_by(
            F.when(starts_record, F.col("opens")).otherwise(F.col("stays_open")), "line"
        )

    split_summaries = annotated_lines.groupBy(
        "split", "file_uri", "file_path", "part", "split_start"
    ).agg(
        ends_in_quotes("if_closed").alias("opens"),
        ends_in_quotes("if_open").alias("stays_open"),
        F.max("if_closed").alias("last_if_closed"),
        F.max("if_open").alias("last_if_open"),
        F.max("line").alias("last_line"),
        F.count("*").alias("lines"),
    )
    file_window = Window.partitionBy("file_path").orderBy("part", "split_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    is_open = F.col("open")
    toggle_parity = F.count_if(opens & ~stays_open).over(preceding_window) % 2 == 1
    base_state = F.last(
        F.when(opens == stays_open, opens != toggle_parity), ignorenulls=True
    ).over(preceding_window)

    last_record_start = F.when(is_open, F.col("last_if_open")).otherwise(
        F.col("last_if_closed")
    )
    last_record_key = F.when(
        last_record_start != _BEFORE_SPLIT,
        F.struct("split", last_record_start.alias("first")),
    )
    record_key = F.when(
        is_open, F.last(last_record_key, ignorenulls=True).over(preceding_window)
    )
    entry_states = split_summaries.withColumn(
        "open", F.coalesce(base_state, F.lit(False)) != toggle_parity
    )
    reaches_boundary = is_open | opens | (last_record_start != F.col("last_line"))
    is_ragged = F.bool_or(reaches_boundary).over(
        Window.partitionBy("file_path", "part")
    )
    return entry_states.select(
        "split",
        "open",
        record_key.alias("record"),
        "lines",
        "file_uri",
        is_ragged.alias("ragged"),
    )
