"""Chat formatting into prefix trees, so that shared beginnings are stored and read once.

Conversations are sorted by their turns.  Those that begin alike then stand together, and one
pass over them writes the tree depth first: a turn that the conversation before already wrote
is not written again.  Each written turn has the position its first character would have in a
plain transcript, and the intervals of the pack that it may attend to, which are the turns it
follows.  A pack is closed at a set size, so the number of conversations that begin alike
doesn't matter; the next pack writes their beginning once more.  What all conversations of a
pack begin with doesn't count towards that size, so that a long beginning is shared too.

Positions, intervals and loss spans count characters (code points) of the pack's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size at which a pack is closed, without the beginning that all its conversations share.
PACK_CHARS = 100_000

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Strings that steer this or other chat formats; a text that holds one is changed reversibly.
CONTROL_STRINGS = [
    "<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    "<start_of_turn>", "<end_of_turn>", "<bos>", "<eos>", "<pad>", "<unk>",
]

_SPAN = "array<struct<start:int,end:int>>"
_PACK = (
    "text string, "
    f"turns array<struct<start:int,end:int,position:int,attends:{_SPAN},loss:struct<start:int,end:int>>>, "
    "conversations array<struct<conv_id:{id},last_turn:int>>"
)


def escape(text: str) -> str:
    """Doubles backslashes and puts one behind the first character of every control string."""
    text = text.replace("\\", "\\\\")
    for control in CONTROL_STRINGS:
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


@dataclass
class Pack:
    """Turns of many conversations, written once each, depth first."""

    pieces: list[str] = field(default_factory=list)
    size: int = 0
    turns: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[tuple[tuple, int]] = field(default_factory=list)  # turns and numbers of the last conversation

    common: int | None = None  # turns that all conversations begin with, which are the first of the pack

    def _shared(self, turns: list[tuple[str, str]]) -> int:
        """How many turns the last conversation begins with too."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        return shared

    def size_beside(self, turns: list[tuple[str, str]]) -> int:
        """Size of the pack without what it would share with one more conversation."""
        common = min(self.common or 0, self._shared(turns))
        return self.size - (self.turns[common - 1]["end"] if common else 0)

    def add(self, conv_id: object, turns: list[tuple[str, str]]) -> None:
        shared = self._shared(turns)
        self.common = len(turns) if self.common is None else min(self.common, shared)
        del self.path[shared:]
        for turn in turns[shared:]:
            self.path.append((turn, self._write(turn)))
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def _write(self, turn: tuple[str, str]) -> int:
        role, text = map(escape, turn)
        head = f"{TURN}{role}{SAYS}"
        before = self.turns[self.path[-1][1]] if self.path else None
        start, end = self.size, self.size + len(head) + len(text) + len(END)
        attends, position = [], 0
        if before:
            position = before["position"] + before["end"] - before["start"]
            attends = [*before["attends"], {"start": before["start"], "end": before["end"]}]
            if len(attends) > 1 and attends[-2]["end"] == attends[-1]["start"]:
                attends[-2:] = [{"start": attends[-2]["start"], "end": attends[-1]["end"]}]
        loss = {"start": start + len(head), "end": end - len(END)} if turn[0] == "assistant" else None
        self.turns.append({"start": start, "end": end, "position": position, "attends": attends, "loss": loss})
        self.pieces += [head, text, END]
        self.size = end
        return len(self.turns) - 1

    def row(self) -> dict:
        return {"text": "".join(self.pieces), "turns": self.turns, "conversations": self.conversations}


def format_conversations(turns: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Packs of formatted conversations; ``turns`` has conv_id, turn, role and text.

    Turns are ordered by their number, then role and text; a null role or text is empty, and
    rows without a conv_id make up one conversation.  A row of the result is one pack: its
    text; per turn its span, position, the spans it attends to besides itself and, for an
    assistant, the span that training counts; and per conversation its last turn.  Other
    columns are ignored.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    said = turns.select("conv_id", F.struct("turn", blank("role"), blank("text")).alias("said"))
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    keyed = whole.withColumn("begins", F.transform("said", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = keyed.repartitionByRange("begins", "conv_id").sortWithinPartitions("begins", "conv_id")
    schema = _PACK.replace("{id}", turns.schema["conv_id"].dataType.simpleString())
    arrow = None

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = Pack()
        for batch in batches:
            nonlocal arrow
            arrow = arrow or _arrow_schema(batch.schema.field("conv_id").type)
            for row in range(batch.num_rows):
                said = [(t["role"], t["text"]) for t in batch["said"][row].as_py()]
                if pack.conversations and pack.size_beside(said) >= pack_chars:
                    yield pa.RecordBatch.from_pylist([pack.row()], arrow)
                    pack = Pack()
                pack.add(batch["conv_id"][row].as_py(), said)
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], arrow)

    return ordered.select("conv_id", "said").mapInArrow(write, schema)


def _arrow_schema(conv_id: pa.DataType) -> pa.Schema:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    turn = [("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("attends", pa.list_(span)), ("loss", span)]
    conversation = pa.struct([("conv_id", conv_id), ("last_turn", pa.int32())])
    return pa.schema([("text", pa.string()), ("turns", pa.list_(pa.struct(turn))), ("conversations", pa.list_(conversation))])


def read_back(packs: DataFrame) -> DataFrame:
    """Each conversation as its last turn sees it through its attention intervals.

    Returns conv_id, formatted (its plain transcript), turns (role and text, unescaped) and
    loss_text (all text that training counts, unescaped).
    """
    kind = packs.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    pattern = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv_id = batch.schema.field("conversations").type.value_type.field("conv_id").type
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            schema = pa.schema([("conv_id", conv_id), ("formatted", pa.string()), ("turns", pa.list_(turn)), ("loss_text", pa.string())])
            for pack in range(batch.num_rows):
                text, turns = batch["text"][pack].as_py(), batch["turns"][pack].as_py()
                losses = [t["loss"] for t in turns if t["loss"]]
                for c in batch["conversations"][pack].as_py():
                    last = turns[c["last_turn"]]
                    seen = [(s["start"], s["end"]) for s in [*last["attends"], last]]
                    formatted = "".join(text[a:b] for a, b in seen)
                    counted = [x for a, b in seen for x in losses if a <= x["start"] and x["end"] <= b]
                    row = {
                        "conv_id": c["conv_id"],
                        "formatted": formatted,
                        "turns": [{"role": unescape(r), "text": unescape(t)} for r, t in pattern.findall(formatted)],
                        "loss_text": "".join(unescape(text[x["start"] : x["end"]]) for x in counted),
                    }
                    yield pa.RecordBatch.from_pylist([row], schema)

    return packs.mapInArrow(read, f"conv_id {kind}, formatted string, turns array<struct<role:string,text:string>>, loss_text string")
