"""Format conversations for training a chat model, and read them back.

A template states how each role's turns are marked, which roles may follow
one another, and whose words the model learns (the loss).  A finite-state
machine walks through a conversation's turns: it checks their order and
emits segments of text, each with a loss flag.

Texts may contain the template's own control strings.  A backslash after the
first character then makes them plain text (``</s>`` becomes ``<\\/s>``), and
one more is added where there are some already, so reading takes away
exactly what was added.

Turns stream through a task in order, so no conversation, however long, is
held in memory as a whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

START = "start"


@dataclass(frozen=True)
class Turn:
    """What stands before and after a role's text, and whether the text
    counts for the loss."""
    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """``follows`` names, for each state, the roles that may come next; a
    role is the state after its turn.  ``other`` marks turns of any role not
    in ``turns``; its text starts with the role's name and a line end.

    No mark may contain another, or end as it begins: what is a mark and what
    is text could not be told apart."""
    turns: dict[str, Turn]
    follows: dict[str, tuple[str, ...]]
    other: Turn
    control: re.Pattern = field(init=False, repr=False)
    escaped: re.Pattern = field(init=False, repr=False)

    def __post_init__(self):
        marks = [m for turn in (*self.turns.values(), self.other) for m in (turn.before, turn.after)]
        if any(a in b for a in marks for b in marks if a is not b) or any(m.startswith(m[k:]) for m in marks for k in range(1, len(m))):
            raise ValueError(f"ambiguous marks: {marks}")
        inner = "|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in marks)
        object.__setattr__(self, "control", re.compile(inner))
        object.__setattr__(self, "escaped", re.compile("|".join(rf"(?<={re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in marks)))

    def escape(self, text: str) -> str:
        return self.control.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        # Only the first backslash after a mark's first character goes.
        return self.escaped.sub("", text)


INSTRUCTIONS = Template(
    turns={"system": Turn("<<SYS>>", "<</SYS>>"), "user": Turn("[INST]", "[/INST]"), "assistant": Turn("<s>", "</s>", loss=True)},
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    other=Turn("<<TURN>>", "<</TURN>>"))

SEGMENTS = "conv_id long, place long, text string, loss boolean, problem string"


def format_conversations(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """The segments of each conversation, in order by ``place``: conv_id,
    place, text, loss, problem.

    ``conversations`` has conv_id, turn, role and text.  Joined in order, a
    conversation's texts are its training text.  Each turn gives three
    segments: its mark, its escaped text (with the template's loss flag) and
    its end mark.  ``problem`` is set on the mark of a turn that the template
    does not allow at its place (``user after user``) and is null elsewhere; such
    turns are formatted all the same, so that the caller decides.

    Turns are ordered by turn, then role and text; a null turn comes first, and
    repeated rows count each time.  A null role counts as an empty one, a null text
    as empty; rows without a conv_id form one conversation.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, place = object(), START, 0
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    current, state, place = conv, START, 0
                turn = template.turns.get(role)
                problem = None if role in template.follows.get(state, ()) else f"{role or 'no role'} after {state or 'no role'}"
                if turn is None:
                    turn, text = template.other, f"{role}\n{text}"
                out += [(conv, place, turn.before, False, problem), (conv, place + 1, template.escape(text), turn.loss, None),
                        (conv, place + 2, turn.after, False, None)]
                state, place = role, place + 3
            yield _batch(out, SEGMENTS)
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn").mapInArrow(step, SEGMENTS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [f.split(" ") for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[kind]) for k, (_, kind) in enumerate(fields)], [name for name, _ in fields])


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
           "n_problems long")


class _Reader:
    """Reads one conversation's text back into turns as it comes, holding no
    more than a turn of it."""

    def __init__(self, template: Template, conv: int | None):
        self.template, self.conv, self.rest = template, conv, ""
        self.turns = self.loss_chars = self.chars = self.problems = 0
        self.all, self.learnt = hashlib.sha256(), hashlib.sha256()

    def read(self, text: str, loss: bool, problem: str | None) -> None:
        self.chars += len(text)
        self.problems += problem is not None
        self.rest += text
        for role, turn in (*self.template.turns.items(), (None, self.template.other)):
            if self.rest.startswith(turn.before) and (end := self.rest.find(turn.after, len(turn.before))) >= 0:
                said = self.template.unescape(self.rest[len(turn.before):end])
                self.all.update((f"{said}\n" if role is None else f"{role}\n{said}\n").encode())
                self.turns, self.rest = self.turns + 1, self.rest[end + len(turn.after):]
                break
        if loss:
            text = self.template.unescape(text)
            self.loss_chars += len(text)
            self.learnt.update(text.encode())

    def row(self) -> tuple:
        return self.conv, self.turns, self.all.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars, self.problems


def read_back(segments: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """What formatted conversations say once read back, as digests that can be
    compared with the source: conv_id, n_turns, turns_sha256 (of role, line
    end, text, line end for each turn), loss_chars and loss_sha256 (of the
    text that counts for the loss), formatted_chars and n_problems."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv, text, loss, problem in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "problem"))):
                if reader is None or reader.conv != conv:
                    done += [reader.row()] if reader else []
                    reader = _Reader(template, conv)
                reader.read(text, loss, problem)
            yield _batch(done, DIGESTS)
        if reader:
            yield _batch([reader.row()], DIGESTS)
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(step, DIGESTS)


def conversation_digests(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Format all conversations, write them to the shared work folder and read them back."""
    return read_back(stored(format_conversations(conversations, template), "formatted"), template)
