"""Recover the turns of a transcript and write them in one canonical chat format.

Transcripts mark speakers in many ways, and some turns carry no mark. A hidden
Markov model reads a transcript line by line: its states are who speaks and
whether the line opens a turn, and it sees a line's speaker marker, length and
ending. All chances are counted from transcripts whose turns are known; the
likeliest path of states (Viterbi) gives the turns.

Defined results: a null or blank transcript has no turns; without labelled
transcripts everything is one ``user`` turn. Only markers that were learned as a
speaker's are taken off; "Note:" and the like stay in the text, and so does a
marker too rare to be learned. The format's own marks are escaped where a text
holds them, so nobody's words can end a turn or begin one. Columns that the
functions add replace input columns of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Distinct speaker markers that the model tells apart; rarer ones are one class.
MARKERS = 10_000
#: A speaker's marker opens turns in this share of its lines and belongs to one role in this share; it is seen so often.
SPEAKER_SHARE, SPEAKER_LINES = 0.9, 5
MARKER = re.compile(r"^\s*(?:[#*>\[(<|-]+\s*)?([^\W\d_][^\W\d]*(?: [^\W\d]+){0,3})\s*(?:[\])>|*]+\s*:?|:)\s*")
TURNS = "array<struct<role:string,text:string>>"


def line_features(line: str) -> tuple[str, str]:
    """The line's speaker marker, or why it has none, and the shape of the rest."""
    found = MARKER.match(line)
    marker = found[1].lower() if found else "" if line.strip() else "blank"
    rest = line[found.end() :] if found else line
    return marker, f"{min(len(rest) // 80, 6)}{'?' if rest.rstrip().endswith('?') else ''}"


def count_features(labelled: DataFrame) -> DataFrame:
    """(kind, a, b, n): how often states follow each other and show each feature.

    ``labelled`` has ``lines``: each line with its role and whether it opens a turn.
    A line with a null role is not counted, and the next one has no known predecessor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lines in batch.column("lines").to_pylist():
                before = "start"
                for line in lines or ():
                    if line["role"] is None:
                        before = None
                        continue
                    state = f"{line['role']}{'+' if line['opens'] else ''}"
                    marker, shape = line_features(line["line"] or "")
                    rows += [("marker", state, marker), ("shape", state, shape)]
                    if before is not None:
                        rows.append(("next", before, state))
                    before = state
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["kind", "a", "b"])

    return labelled.select("lines").mapInArrow(count, "kind string, a string, b string").groupBy("kind", "a", "b").agg(F.count(F.lit(1)).alias("n"))


def learn_transcripts(labelled: DataFrame) -> dict[str, dict[str, dict[str, int]]]:
    """Counts by kind and state; of the markers, the ``MARKERS`` most frequent."""
    counts = count_features(labelled)
    common = counts.where("kind = 'marker'").groupBy("b").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "b").limit(MARKERS)
    kept = counts.where("kind != 'marker'").unionByName(counts.join(common.select("b"), "b", "left_semi"))
    model: dict[str, dict[str, dict[str, int]]] = {"next": {}, "marker": {}, "shape": {}}
    for row in kept.collect():
        model[row["kind"]].setdefault(row["a"], {})[row["b"]] = row["n"]
    return model


def speaker_markers(counts: dict[str, dict[str, int]]) -> set[str]:
    """Markers that name a speaker, from how often each state showed each marker."""
    seen: dict[str, dict[str, int]] = {}
    for state, markers in counts.items():
        for marker, n in markers.items():
            found = seen.setdefault(marker, {})
            for part in ("lines", state.rstrip("+"), *(["opens"] if state.endswith("+") else [])):
                found[part] = found.get(part, 0) + n
    enough = lambda found: min(found.get("opens", 0), max(found.get(r, 0) for r in ROLES)) >= SPEAKER_SHARE * found["lines"]
    return {m for m, found in seen.items() if m not in ("", "blank") and found["lines"] >= SPEAKER_LINES and enough(found)}


class TranscriptModel:
    def __init__(self, counts: dict[str, dict[str, dict[str, int]]]):
        self.states = [f"{role}{mark}" for role in ROLES for mark in ("+", "")]
        self._seen = {kind: sorted(set(chain.from_iterable(rows.values()))) for kind, rows in counts.items()}
        self._start = self._logs(counts["next"], ["start"], self.states)[0]
        self._next = self._logs(counts["next"], self.states, self.states)
        self._sees = {
            kind: dict(zip([*self._seen[kind], None], self._logs(counts[kind], self.states, [*self._seen[kind], None]).T))
            for kind in ("marker", "shape")
        }
        self._start[1::2] = -1e9
        # A role that no labelled line had has no features to go by, and is never chosen.
        unseen = [i for i, state in enumerate(self.states) if f"{state.rstrip('+')}+" not in counts["marker"]]
        self._start[unseen] = self._next[:, unseen] = -1e9
        self._trained = bool(counts["next"])
        self._speakers = speaker_markers(counts["marker"])

    @staticmethod
    def _logs(counts: dict[str, dict[str, int]], rows: list[str], columns: list) -> np.ndarray:
        """Log chances by row; a row with few counts leans towards what all rows show together."""
        table = np.array([[counts.get(r, {}).get(c, 0) for c in columns] for r in rows], float)
        common = table.sum(axis=0) + 0.05
        table += common / common.sum()
        return np.log(table / table.sum(axis=1, keepdims=True))

    def path(self, lines: list[str]) -> list[str]:
        """The likeliest state of every line."""
        back, score = [], None
        for line in lines:
            marker, shape = line_features(line)
            sees = sum(self._sees[k].get(v, self._sees[k][None]) for k, v in (("marker", marker), ("shape", shape)))
            if score is None:
                score = self._start + sees
                continue
            steps = score[:, None] + self._next
            back.append(steps.argmax(axis=0))
            score = steps.max(axis=0) + sees
        at = int(score.argmax())
        path = [at]
        for step in reversed(back):
            path.append(at := int(step[at]))
        return [self.states[i] for i in reversed(path)]

    def turns(self, transcript: str | None) -> list[dict[str, str]]:
        if not transcript or not transcript.strip():
            return []
        if not self._trained:
            return [{"role": "user", "text": transcript.strip()}]
        lines, found = transcript.split("\n"), []
        for line, state in zip(lines, self.path(lines)):
            opens = state.endswith("+")
            if opens or not found:
                marker = MARKER.match(line)
                known = marker and marker[1].lower() in self._speakers
                found.append({"role": state.rstrip("+"), "text": line[marker.end() :] if known else line})
            else:
                found[-1]["text"] += "\n" + line
        return [t | {"text": t["text"].strip()} for t in found]


def render_chat(turns: Column) -> Column:
    """The canonical text of an array of (role, text); marks of the format inside a text begin with ``&lt;`` instead of ``<``."""
    plain = lambda t: F.regexp_replace(t.text, r"<(\|im_(?:start|end)\|>)", r"&lt;$1")
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|im_start|>"), t.role, F.lit("\n"), plain(t), F.lit("<|im_end|>\n"))), "")


def format_transcripts(transcripts: DataFrame, labelled: DataFrame, text: str = "transcript") -> DataFrame:
    """Add ``turns`` (role, text) and ``chat``, their canonical text."""
    learned = transcripts.sparkSession.sparkContext.broadcast(learn_transcripts(labelled))

    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = TranscriptModel(learned.value)
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for texts in batches:
            yield pa.array([model.turns(t) for t in texts.to_pylist()], kind)

    return transcripts.withColumn("turns", F.arrow_udf(parse, TURNS)(text)).withColumn("chat", render_chat(F.col("turns")))
