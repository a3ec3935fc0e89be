"""Chat turns as one training text, with the part the model learns from.

The template is a black box from turns to text. It is rendered for one turn
more each time; what is new at the end is that turn's span. A template that
changes earlier text when a turn is added is found out that way. A probe in
place of the turn's text shows where in the span the text itself stands.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_PROBE = "\x02text\x03"
LONG = 64  # turns after which the prefix is shortened


def escape(text: str) -> str:
    """Text without control strings, from which ``unescape`` gets the original back."""
    text = text.replace("\\", "\\\\")
    for control in _CONTROL:
        text = text.replace(control, control[0] + "\\" + control[1:])
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text) if "\\" in text else text


def instruct_template(turns: list[Turn]) -> str:
    """Each turn between ``<s>`` and ``</s>``, its role between instruction marks."""
    return "".join(f"<s>[INST]{escape(role)}[/INST]{escape(text)}</s>" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``instruct_template`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Rendering:
    """One conversation, rendered turn by turn."""

    def __init__(self, template: Template, learn: frozenset[str]):
        self.template, self.learn = template, learn
        self.prefix: list[Turn] = []
        self.before = template([])
        self.parts, self.length = [self.before], len(self.before)
        self.turns: list[tuple[int, int]] = []
        self.loss: list[tuple[int, int]] = []
        self.all: list[Turn] = []
        self.rewrites = self.shortened = False

    def add(self, turn: Turn) -> None:
        self.all.append(turn)
        if self.rewrites:
            return
        after = self.template([*self.prefix, turn])
        if not after.startswith(self.before):
            self.rewrites = True
            return
        new = after[len(self.before):]
        if turn[0] in self.learn:
            probe = self.template([*self.prefix, (turn[0], _PROBE)])[len(self.before):]
            head = probe.find(_PROBE)
            if head >= 0:
                self.loss.append((self.length + head, self.length + len(new) - (len(probe) - head - len(_PROBE))))
        self.turns.append((self.length, self.length + len(new)))
        self.parts.append(new)
        self.length += len(new)
        # A long conversation goes on from its latest turns if the template renders this one alike after them.
        if len(self.prefix) >= LONG:
            recent = self.prefix[:1] + self.prefix[-LONG // 2:]
            if self.template([*recent, turn]) == self.template(recent) + new:
                self.prefix, after, self.shortened = recent, self.template([*recent, turn]), True
        self.prefix.append(turn)
        self.before = after

    def row(self, conv_id: int) -> tuple:
        formatted = "".join(self.parts)
        if self.rewrites or self.shortened:
            # A shortened prefix hides what the template only does to longer conversations.
            whole = self.template(self.all)
            if self.rewrites or whole != formatted:
                return conv_id, whole, None, None, True
        return conv_id, formatted, self.turns, self.loss, False


FORMATTED = ("conv_id bigint, formatted string, turn_spans array<struct<start:int,end:int>>, "
             "loss_spans array<struct<start:int,end:int>>, rewrites_history boolean")


def format_chats(turns: DataFrame, template: Template = instruct_template,
                 learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: its text, the span of each turn, and the spans of the texts to learn from.

    Rows of ``(conv_id, turn, role, text)`` are taken in the order of ``turn``,
    null first, then role and text; each row is a turn, repeated ones too. A
    null role or text is empty. Spans count characters. For a template that
    rewrites history the spans are null. Conversations stream through the tasks,
    so that one takes the memory of its own text and no more.
    """
    roles = frozenset(learn)

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, rows, held = None, None, [], 0
        columns = ["conv_id", "formatted", "turn_spans", "loss_spans", "rewrites_history"]
        for batch in batches:
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if state is None or conv_id != current:
                    if state:
                        rows.append(state.row(current))
                        held += state.length
                    if held > 1 << 22:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                    current, state = conv_id, Rendering(template, roles)
                state.add((role, text))
        if state:
            rows.append(state.row(current))
            yield pd.DataFrame(rows, columns=columns)

    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(order).where("conv_id IS NOT NULL").fillna("", ["role", "text"]).repartition(
        "conv_id").sortWithinPartitions(*order)
    return ordered.select("conv_id", "role", "text").mapInPandas(of_batches, FORMATTED)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sha = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
    for batch in batches:
        rows = []
        for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"]):
            turns = read_turns(text)
            learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
            rows.append((conv_id, len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)), len(learnt),
                         sha(learnt), len(text)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                          "formatted_chars"])


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted chats: turns and learnt text as counts and SHA-256 digests."""
    return formatted.select("conv_id", "formatted", "loss_spans").mapInPandas(
        _digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                  "formatted_chars bigint")
