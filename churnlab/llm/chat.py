"""Recovery of speaker roles from plain transcripts, and canonical rendering of the turns.

A hidden Markov model reads a transcript line by line. Its states say who speaks and whether
the line opens a turn. It sees the speaker marker at the start of a line (``User:``,
``**Bot**``, ``### Human``) and features of the line: whether a blank line stands before it,
and its length. Viterbi's algorithm finds the likeliest states of all lines together, so
turns without a marker get the role that fits their neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import map_texts

ROLES = ("system", "user", "assistant")
#: States 0 to 2 open a turn of that role; 3 to 5 continue it.
STATES = 2 * len(ROLES)
MARKER = re.compile(r"^\s*(?:#{1,4}\s*|\*\*|\[|<)?([^\W\d_][\w ]{0,20}?)(?:\*\*:?|\]:?|>:?|:)(?:\s+|$)")
MESSAGES = "array<struct<role:string,text:string>>"


def observe(lines: list[str]) -> list[tuple[str, int]]:
    """Speaker marker in lower case ('' for none) and shape of each line."""
    out, blank = [], True
    for line in lines:
        found = MARKER.match(line)
        length = 0 if not line.strip() else 1 if len(line) < 80 else 2 if len(line) < 300 else 3
        out.append((found[1].lower() if found else "", 2 * length + blank))
        blank = not line.strip()
    return out


@dataclass
class RoleModel:
    """Log-probabilities of first states, transitions, markers and line shapes, and the
    markers that name a speaker: those that mostly open turns, nearly always of one role."""

    first: np.ndarray
    step: np.ndarray
    markers: dict[str, np.ndarray]
    other_marker: np.ndarray
    shapes: np.ndarray
    speakers: frozenset[str]

    def decode(self, seen: list[tuple[str, int]]) -> list[int]:
        """The likeliest states of a transcript's lines."""
        score, back = None, []
        for marker, shape in seen:
            emitted = self.markers.get(marker, self.other_marker) + self.shapes[:, shape]
            if score is None:
                score = self.first + emitted
                continue
            paths = score[:, None] + self.step
            back.append(paths.argmax(axis=0))
            score = paths.max(axis=0) + emitted
        if score is None:
            return []
        states = [int(score.argmax())]
        for came in reversed(back):
            states.append(int(came[states[-1]]))
        return states[::-1]


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for turns in batch["turns"].to_pylist():
            lines: list[str] = []
            states: list[int] = []
            for turn in turns or []:
                if turn["role"] not in ROLES:
                    continue
                if lines and turn["after_blank"]:
                    lines.append("")
                    states.append(states[-1] % len(ROLES) + len(ROLES))
                role, own = ROLES.index(turn["role"]), (turn["text"] or "").split("\n")
                lines += own
                states += [role] + [role + len(ROLES)] * (len(own) - 1)
            rows += [(before, state, *seen) for before, state, seen in zip([-1, *states], states, observe(lines))]
        columns = list(zip(*rows)) or [(), (), (), ()]
        kinds = (pa.int32(), pa.int32(), pa.string(), pa.int32())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["before", "state", "marker", "shape"])


def fit(labelled: DataFrame) -> RoleModel:
    """Count a model on transcripts whose turns are known.

    ``turns`` holds, in order, structs of role, text as it stands in the transcript (marker
    included) and after_blank (1 if a blank line stands before it). Other roles don't count. Markers used once in a
    thousand openings or less count as unknown names.
    """
    counts = map_texts(labelled.select("turns"), _observed, "before int, state int, marker string, shape int")
    grouped = counts.groupBy("before", "state").count().collect()
    markers = counts.groupBy("marker", "state").count()
    openings = sum(r["count"] for r in grouped if r["state"] < len(ROLES))
    common = markers.where(F.col("count") > openings / 1000).collect()
    rest = {r["state"]: r["n"] for r in markers.where(F.col("count") <= openings / 1000).groupBy("state").agg(F.sum("count").alias("n")).collect()}
    first, step, shapes = np.full(STATES, 0.1), np.full((STATES, STATES), 0.1), np.full((STATES, 8), 0.1)
    for r in grouped:
        (first if r["before"] < 0 else step[r["before"]])[r["state"]] += r["count"]
    for r in counts.groupBy("state", "shape").count().collect():
        shapes[r["state"], r["shape"]] += r["count"]
    first[len(ROLES) :] = 1e-9
    for a in range(STATES):
        for role in range(len(ROLES)):
            if a % len(ROLES) != role:
                step[a, len(ROLES) + role] = 1e-9  # only its own speaker continues a turn
    table = {"": np.full(STATES, 0.1)}
    for r in common:
        table.setdefault(r["marker"], np.full(STATES, 0.1))[r["state"]] += r["count"]
    other = np.array([0.1 + rest.get(s, 0) for s in range(STATES)])
    totals = other + sum(table.values())
    share = lambda x: np.log(x / x.sum(axis=-1, keepdims=True))
    speakers = frozenset(m for m, x in table.items() if m and x[: len(ROLES)].max() > 0.8 * x.sum())
    return RoleModel(share(first), share(step), {m: np.log(x / totals) for m, x in table.items()}, np.log(other / totals), share(shapes), speakers)


def split_turns(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """Role and text of each turn, speaker markers and outer blank lines removed."""
    lines = text.split("\n")
    seen = observe(lines)
    turns: list[tuple[str, list[str]]] = []
    for line, (marker, _), state in zip(lines, seen, model.decode(seen)):
        if state < len(ROLES):
            turns.append((ROLES[state], [MARKER.sub("", line, count=1) if marker in model.speakers else line]))
        else:
            turns[-1][1].append(line)
    joined = [(role, "\n".join(part).strip("\n")) for role, part in turns]
    return [(role, body) for role, body in joined if body.strip()]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in the canonical layout: ``<|role|>``, the text, ``<|end|>``.

    Where a text itself holds ``<|``, a backslash is put between the two characters (and one
    more where there are some), so that it can't pass for a token of the layout.
    """
    escaped = lambda text: re.sub(r"<(\\*)\|", r"<\\\1|", text)
    return "".join(f"<|{role}|>\n{escaped(text)}\n<|end|>\n" for role, text in turns)


def parse_rendered(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = re.findall(r"<\|(\w+)\|>\n(.*?)\n<\|end\|>\n", text, re.S)
    return [(role, re.sub(r"<\\(\\*)\|", r"<\1|", body)) for role, body in turns]


def _parsed(model: RoleModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [split_turns(t or "", model) for t in batch["transcript"].to_pylist()]
            messages = pa.array([[{"role": r, "text": t} for r, t in turns] for turns in found], kind)
            yield pa.record_batch([batch["conv_id"], messages, pa.array(map(render, found), pa.string())], names=["conv_id", "messages", "rendered"])

    return run


def format_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Parse every row of ``transcripts`` (conv_id, transcript).

    One row comes back for each: conv_id, messages (role and text of each turn) and rendered.
    A null or blank transcript has no messages and renders as the empty string. Repeated
    rows are parsed one by one; an empty table gives no rows; other columns are ignored.
    """
    rows = transcripts.select(F.col("conv_id").cast("long"), "transcript")
    return map_texts(rows, _parsed(model), f"conv_id long, messages {MESSAGES}, rendered string")
