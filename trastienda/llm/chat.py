"""Chat formatting: a state machine over roles validates turn order and emits segments with loss flags.

The template defines the state machine. Its states are the start state and the roles; each specifies which roles
may follow, whether a conversation may end there, and what a turn emits. Since the state after a turn is that
turn's role, a very long conversation can be split into chunks and processed in parallel.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trastienda.llm.corpus import read_corpus

TURNS_PER_CHUNK = 1024
BATCH_ROWS = 1024
RUN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "position": pa.int64(),
        "whole": pa.bool_(),
        "said": pa.binary(),
        "learnt": pa.binary(),
        "n_turns": pa.int64(),
        "loss_chars": pa.int64(),
        "formatted_chars": pa.int64(),
        "valid": pa.bool_(),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "valid": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RoleState:
    """A role's allowed `next` roles, whether it may end a conversation, and which segments count towards the loss."""

    next: tuple[str, ...] = ()
    final: bool = False
    learn_text: bool = False
    learn_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    `turn_start` and `turn_end` must each contain one of the control tokens in `controls`. A control token in a
    turn's text is escaped with a backslash after its first character, as is any sequence that already looks like
    an escaped token. All other text is unchanged, and no text can inject a turn boundary.
    """

    turn_start: str
    role_end: str
    turn_end: str
    controls: tuple[str, ...]
    first_roles: tuple[str, ...]
    roles: Mapping[str, RoleState]

    def _in_control(self, backslashes: str) -> str:
        patterns = (
            rf"(?<={re.escape(token[0])}){backslashes}(?=\\*{re.escape(token[1:])})"
            for token in self.controls
        )
        return "|".join(patterns)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._in_control(""), r"\\")

    def unescape(self, text: str) -> str:
        return re.sub(self._in_control(r"\\"), "", text) if "\\" in text else text

    def has(self, role: Column, flag: str) -> Column:
        return role.isin(
            [name for name, state in self.roles.items() if getattr(state, flag)]
        )

    def allows(self, previous_role: Column, role: Column) -> Column:
        """Check whether the transition to `role` is valid. A null `previous_role` is the start state."""
        allowed = F.when(previous_role.isNull(), role.isin(*self.first_roles))
        for name, state in self.roles.items():
            allowed = allowed.when(previous_role == name, role.isin(*state.next))
        return allowed.otherwise(False)

    def emit(self, role: Column, text: Column) -> Column:
        """Build the segments of a turn. The role is URL-encoded to prevent header injection."""
        segments = (
            (
                F.concat(
                    F.lit(self.turn_start), F.url_encode(role), F.lit(self.role_end)
                ),
                F.lit(False),
            ),
            (self.escape(text), self.has(role, "learn_text")),
            (F.lit(self.turn_end), self.has(role, "learn_end")),
        )
        return F.array(
            *(
                F.struct(text.alias("text"), loss.alias("loss"))
                for text, loss in segments
            )
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and the original text of each turn in a formatted string."""
        for turn in formatted.split(self.turn_start)[1:]:
            role, _, rest = turn.partition(self.role_end)
            yield unquote_plus(role), self.unescape(rest.partition(self.turn_end)[0])


CHAT_MARKUP = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    first_roles=("system", "user"),
    roles={
        "system": RoleState(next=("user",)),
        "user": RoleState(next=("assistant",)),
        "assistant": RoleState(next=("user", "tool"), final=True, learn_text=True),
        "tool": RoleState(next=("assistant", "tool")),
    },
)


def _compute_chunk_start_states(turns: DataFrame) -> DataFrame:
    """Compute the turn offset and entry state of each conversation chunk, without reading the text column."""
    chunks = turns.groupBy("part").agg(
        F.count("*").alias("turns"), F.max("place")["role"].alias("last_role")
    )
    chunk_window = Window.partitionBy("part.conv_id").orderBy(
        F.asc_nulls_last("part.number")
    )
    return chunks.select(
        "part",
        (F.sum("turns").over(chunk_window) - F.col("turns")).alias("turns_before"),
        F.sum("turns").over(Window.partitionBy("part.conv_id")).alias("n_turns"),
        F.lag("last_role").over(chunk_window).alias("entry_state"),
    )


def format_turns(
    conversations: DataFrame, template: ChatTemplate = CHAT_MARKUP
) -> DataFrame:
    """Format each row of `conversations(conv_id, turn, role, text)` as a 1-based `position`, `role` and `segments`.

    A conversation's text is its segments concatenated by position, up to the turn flagged `is_last`. `error` is
    `unknown_role`, `out_of_order`, `unfinished` (the last turn's role is not a final state) or null. Invalid turns
    are formatted too, so the caller decides what to drop. Turns are ordered by `turn`, nulls last, then by role and
    text. A null role or text is treated as empty, duplicate rows are separate turns, and rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    role = F.coalesce("role", F.lit("")).alias("role")
    chunk_number = F.floor(F.col("turn") / TURNS_PER_CHUNK).alias("number")
    turns = conversations.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id"), chunk_number).alias(
            "part"
        ),
        F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", role).alias(
            "place"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn_window = Window.partitionBy("part").orderBy("place", "text")
    role = F.col("place.role")
    turns_with_state = turns.join(
        _compute_chunk_start_states(turns), "part"
    ).withColumns(
        {
            "position": F.col("turns_before") + F.row_number().over(turn_window),
            "state": F.coalesce(F.lag(role).over(turn_window), "entry_state"),
        }
    )
    is_last = (F.col("position") == F.col("n_turns")).alias("is_last")
    error = (
        F.when(~role.isin(*template.roles), "unknown_role")
        .when(~template.allows(F.col("state"), role), "out_of_order")
        .when(is_last & ~template.has(role, "final"), "unfinished")
    )
    segments = template.emit(role, F.col("text")).alias("segments")
    return turns_with_state.select(
        "part.conv_id", "position", is_last, role, segments, error.alias("error")
    )


def _iter_row_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS).to_pylist()


def _parse_run(turns: list[dict], template: ChatTemplate) -> dict:
    """Parse a run of consecutive turns into its transcript (`said`) and the text included in the loss (`learnt`).

    Both are SHA-256 digests if the run is a complete conversation (`whole`), and raw bytes otherwise.
    """
    segments = [segment for turn in turns for segment in turn["segments"]]
    formatted = "".join(segment["text"] for segment in segments)
    parsed_turns = [f"{role}\n{text}\n" for role, text in template.parse(formatted)]
    loss_text = "".join(
        template.unescape(segment["text"]) for segment in segments if segment["loss"]
    )
    is_complete = turns[0]["position"] == 1 and turns[-1]["is_last"]
    contents = {"said": "".join(parsed_turns).encode(), "learnt": loss_text.encode()}
    return {
        "conv_id": turns[0]["conv_id"],
        "position": turns[0]["position"],
        "whole": is_complete,
        **{
            name: hashlib.sha256(content).digest() if is_complete else content
            for name, content in contents.items()
        },
        "n_turns": len(parsed_turns),
        "loss_chars": len(loss_text),
        "formatted_chars": len(formatted),
        "valid": all(turn["error"] is None for turn in turns),
    }


def _parse_runs(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for turns in _iter_row_batches(batches):
        # Gaps and islands: position minus row index is constant within a run of consecutive turns.
        keyed_turns = (
            ((turn["conv_id"], turn["position"] - index), turn)
            for index, turn in enumerate(turns)
        )
        runs = (
            [turn for _, turn in run] for _, run in groupby(keyed_turns, itemgetter(0))
        )
        yield pa.RecordBatch.from_pylist(
            [_parse_run(run, template) for run in runs], RUN_SCHEMA
        )


def _digest_conversation(conv_id: int | None, runs: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals, valid = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}, True
    for run in runs:
        totals, valid = {
            name: total + run[name] for name, total in totals.items()
        }, valid and run["valid"]
        turns_hash.update(run["said"])
        loss_hash.update(run["learnt"])
    digests = (
        (run["said"], run["learnt"])
        if run["whole"]
        else (turns_hash.digest(), loss_hash.digest())
    )
    turns_sha256, loss_sha256 = map(bytes.hex, digests)
    return {
        "conv_id": conv_id,
        **totals,
        "valid": valid,
        "turns_sha256": turns_sha256,
        "loss_sha256": loss_sha256,
    }


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = (run for rows in _iter_row_batches(batches) for run in rows)
    digests = (
        _digest_conversation(conv_id, conv_runs)
        for conv_id, conv_runs in groupby(runs, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, DIGEST_SCHEMA)


def parse_formatted_turns(
    formatted: DataFrame, template: ChatTemplate = CHAT_MARKUP
) -> DataFrame:
    """Parse the output of `format_turns` into one row per run of consecutive turns, without a shuffle."""
    turns = formatted.select("conv_id", "position", "is_last", "segments", "error")
    return turns.mapInArrow(
        partial(_parse_runs, template=template), from_arrow_schema(RUN_SCHEMA)
    )


def audit_formatting(
    formatted: DataFrame, template: ChatTemplate = CHAT_MARKUP
) -> DataFrame:
    """Parse formatted turns back, and hash each conversation's turns and the text selected by its loss mask.

    The digests match those of the input if nothing was lost, injected or incorrectly masked. Rows may arrive in
    any order. A conversation whose turns are contiguous, as `format_turns` leaves all but the longest, is hashed
    before the shuffle. The others are parsed in parallel, and since hashing is sequential, a single task then
    hashes each one's bytes, a batch at a time.
    """
    runs = (
        parse_formatted_turns(formatted, template)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
    )
    return runs.mapInArrow(_merge_runs, from_arrow_schema(DIGEST_SCHEMA))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation's turns as segments with loss flags, and flag the invalid turns."""
    return format_turns(read_corpus(spark, data_dir, "conversations"))
