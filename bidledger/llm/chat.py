"""Render conversations as training text after applying minimum-cost role repairs.

To bound task memory, long conversations are split into parts. Each part is summarised by its minimum transition
cost for every pair of entry and exit states, and a shortest-path search over those summaries determines the
boundary states of each part.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bidledger.llm.role_repair import (
    VALID_TRANSITIONS,
    ROLES,
    START,
    UNKNOWN,
    EditCosts,
    Transition,
    Step,
    find_min_cost_paths,
    build_closing_step,
    build_turn_steps,
)
from bidledger.llm.rows import or_empty
from bidledger.operators.joins import SizedTable, sized_join
from bidledger.operators.ordering import add_global_rank
from bidledger.storage.workspace import materialize

# Maps alternative role names used by chat datasets to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}
CLOSING = "closing"


class Template(NamedTuple):
    """Chat template. Each message renders as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    merge_separator: str = "\n\n"


def render_chats(
    turns_df: DataFrame,
    template: Template = Template(),
    costs: EditCosts = EditCosts(),
    final_roles: Sequence[str] = ("assistant", "user"),
    part_turns: int = 1024,
) -> DataFrame:
    """Render ``turns_df`` (conv_id, turn, role, text) as one row per conversation, or per part of a long one.

    Returns ``conv_id``, a zero-based ``part``, ``text``, the ``roles`` of the messages starting in that part,
    ``n_turns``, ``n_merged``, ``n_relabelled``, ``n_inserted`` and ``repair_cost``. The concatenated text of a
    conversation's parts does not depend on ``part_turns``.

    Turns are sorted by turn number (nulls last), then role and text; duplicate rows count as separate turns.
    Roles are case-insensitive, and null or unknown roles are inferred. Null text is treated as empty, text is
    never truncated, and template markers in the text are escaped by inserting a space. Turns with a null id
    form a single conversation. Other columns are ignored, and empty input produces empty output.
    """
    steps = {**build_turn_steps(costs), CLOSING: build_closing_step(costs, final_roles)}
    role_name = F.lower(F.trim("role"))
    alias_map = F.map_from_arrays(
        F.lit(list(ROLE_ALIASES)), F.lit(list(ROLE_ALIASES.values()))
    )
    role = F.coalesce(
        F.when(role_name.isin(*ROLES), role_name),
        F.try_element_at(alias_map, role_name),
        F.lit(UNKNOWN),
    )
    text = or_empty(F.col("text")).alias("text")
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", role.alias("role"), text
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns_df = turns_df.select(F.struct("conv_id").alias("chat"), turn.alias("turn"))

    long_chats = SizedTable(
        turns_df.groupBy("chat").count().where(F.col("count") > part_turns)
    )
    turns_df = long_chats.join(turns_df, ["chat"], "left")
    unsplit_df = turns_df.where(F.col("count").isNull()).withColumns(
        {"part": F.lit(0), "is_last": F.lit(True)}
    )
    parts_df = _collect_turns(unsplit_df).withColumns(
        {"entry": F.lit(START), "exit": F.lit(START)}
    )
    if long_chats.measured["rows"]:
        split_df = materialize(
            _collect_turns(
                _split_conversations(
                    turns_df.where(F.col("count").isNotNull()), part_turns
                )
            )
        )
        parts_df = parts_df.unionByName(
            split_df.join(_compute_boundary_states(split_df, steps), ["chat", "part"])
        )
    return _render_parts(parts_df.withColumn("repair", _repair_roles(steps)), template)


def _split_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Rank the turns of long conversations across partitions and assign each turn to a ``part``."""
    ranked_df = materialize(
        add_global_rank(
            turns_df.withColumn("spread", F.spark_partition_id()),
            ["chat", "turn", "spread"],
        )
    )
    ranked_df = sized_join(
        ranked_df,
        ranked_df.groupBy("chat").agg(F.min("place").alias("first")),
        ["chat"],
    )
    part = F.expr(f"(place - first) DIV {part_turns}").cast("int")
    return ranked_df.withColumns(
        {"part": part, "is_last": part == F.expr(f"(count - 1) DIV {part_turns}")}
    )


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate to one row per part, with its sorted ``turns`` and the names of its automaton ``steps``."""
    parts_df = turns_df.groupBy("chat", "part", "is_last").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    roles = F.col("turns.role")
    steps = F.when(F.col("is_last"), F.array_append(roles, CLOSING)).otherwise(roles)
    return parts_df.select("chat", "part", "turns", steps.alias("steps"))


def _compute_boundary_states(parts_df: DataFrame, steps: dict[str, Step]) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` state on its conversation's minimum-cost path."""
    transitions_type = DataType.fromDDL(
        "array<struct<entry: string, exit: string, cost: long>>"
    )
    arrow_type = to_arrow_type(transitions_type)

    def compute_transitions(step_names: list[str]) -> list[tuple]:
        part_steps = [steps[name] for name in step_names]
        return [
            (entry, path.state, path.cost)
            for entry in VALID_TRANSITIONS
            for path in find_min_cost_paths(entry, part_steps)
        ]

    @F.arrow_udf(transitions_type)
    def transitions_udf(step_lists: pa.Array) -> pa.Array:
        return pa.array(
            [compute_transitions(step_names.as_py()) for step_names in step_lists],
            arrow_type,
        )

    def build_step(transitions: pa.ListScalar) -> Step:
        step = {state: [] for state in VALID_TRANSITIONS}
        for transition in transitions.as_py():
            step[transition["entry"]].append(
                Transition(transition["exit"], transition["cost"], transition["exit"])
            )
        return step

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("part")
        (path,) = find_min_cost_paths(START, map(build_step, summaries["crossings"]))
        boundaries = summaries.select(["chat", "part"]).append_column(
            "entry", [[START, *path.label[:-1]]]
        )
        return boundaries.append_column("exit", [path.label])

    schema = parts_df.select(
        "chat", "part", F.lit("").alias("entry"), F.lit("").alias("exit")
    ).schema.toNullable()
    summaries_df = parts_df.select(
        "chat", "part", transitions_udf("steps").alias("crossings")
    )
    return summaries_df.groupBy("chat").applyInArrow(resolve_boundaries, schema)


def _repair_roles(steps: dict[str, Step]) -> Column:
    """Return the ``cost`` and ``edits`` of a part's minimum-cost path. Only roles are sent to Python, not text."""
    repair_type = DataType.fromDDL(
        "cost long, edits array<struct<inserted: array<string>, role: string, merged: boolean>>"
    )
    arrow_type = to_arrow_type(repair_type)

    def iter_repairs(*columns: pa.Array) -> Iterator[tuple]:
        for step_names, entry_state, exit_state in zip(*columns):
            paths = find_min_cost_paths(
                entry_state.as_py(), (steps[name] for name in step_names.as_py())
            )
            yield next(
                (path.cost, path.label)
                for path in paths
                if path.state == exit_state.as_py()
            )

    def repair_batch(
        step_lists: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        return pa.array(iter_repairs(step_lists, entry_states, exit_states), arrow_type)

    return F.arrow_udf(repair_batch, repair_type).asNondeterministic()(
        "steps", "entry", "exit"
    )


def _render_parts(parts_df: DataFrame, template: Template) -> DataFrame:
    """Render each part's text and compute its repair metrics.

    A message is closed only when the next one opens, so merged messages can span part boundaries.
    """
    terminator = f"{template.closing}\n"
    edits = F.col("repair.edits")

    def get_header_roles(edit: Column) -> Column:
        return F.array_compact(
            F.array_append(edit["inserted"], F.when(~edit["merged"], edit["role"]))
        )

    def render_turn(edit: Column, turn: Column) -> Column:
        text = turn["text"]
        for marker in (template.opening, template.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        headers = F.transform(
            get_header_roles(edit),
            lambda role: F.concat(
                F.lit(terminator + template.opening), role, F.lit("\n")
            ),
        )
        prefix = F.when(edit["merged"], template.merge_separator).otherwise(
            F.array_join(headers, "")
        )
        return F.concat(prefix, F.coalesce(text, F.lit(terminator)))

    def count_edits(predicate) -> Column:
        return F.size(
            F.filter(F.zip_with(edits, "turns", predicate), lambda is_match: is_match)
        )

    text = F.array_join(F.zip_with(edits, "turns", render_turn), "")
    return parts_df.select(
        "chat.conv_id",
        "part",
        F.substr(
            text, F.when(F.col("part") == 0, len(terminator) + 1).otherwise(1)
        ).alias("text"),
        F.flatten(F.transform(edits, get_header_roles)).alias("roles"),
        F.size("turns").alias("n_turns"),
        count_edits(lambda edit, turn: edit["merged"]).alias("n_merged"),
        count_edits(lambda edit, turn: edit["role"] != turn["role"]).alias(
            "n_relabelled"
        ),
        F.size(F.flatten(edits["inserted"])).alias("n_inserted"),
        F.col("repair.cost").alias("repair_cost"),
    )
