"""Figures for publication, rounded so that small groups don't show and all totals add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.operators.clinical import attach_site, demographics
from carecadence.plans.context import Run

#: Published counts are multiples of this.
BASE = 5


def round_with_totals(counts: np.ndarray, base: int = BASE) -> np.ndarray:
    """Rounds a table of counts to neighbouring multiples of ``base``, and its totals with it.

    Every count, row total, column total and the overall total moves by less than ``base``;
    multiples stay.  One more row and column first fill all totals up to multiples.  Then a
    closed walk through cells that are none, along rows and columns in turn, can be raised and
    lowered by turns without changing a total, until one of its cells is a multiple.
    """
    rows, columns = counts.shape
    table = np.zeros((rows + 1, columns + 1), dtype=np.int64)
    table[:-1, :-1] = counts
    table[:-1, -1] = -counts.sum(axis=1) % base
    table[-1, :-1] = -counts.sum(axis=0) % base
    table[-1, -1] = counts.sum() % base
    while True:
        odd = table % base != 0
        start = np.argwhere(odd)
        if not len(start):
            return table[:-1, :-1]
        walk = _closed_walk(odd, tuple(start[0]))
        up, down = walk[::2], walk[1::2]
        step = min([base - table[c] % base for c in up] + [table[c] % base for c in down])
        for c in up:
            table[c] += step
        for c in down:
            table[c] -= step


def _closed_walk(odd: np.ndarray, cell: tuple[int, int]) -> list[tuple[int, int]]:
    """Cells of ``odd`` that alternate between sharing a row and a column, back to the first.

    Each row and column with one such cell has another, as its total is a multiple.
    """
    walk, seen = [cell], {("row", cell[0]): 0}  # every line with the place of the cell it was left from
    while True:
        row, column = walk[-1]
        if len(walk) % 2:  # go along the row
            other = next(c for c in np.flatnonzero(odd[row]) if c != column)
            walk.append((row, int(other)))
            key = ("column", int(other))
        else:
            other = next(r for r in np.flatnonzero(odd[:, column]) if r != row)
            walk.append((int(other), column))
            key = ("row", int(other))
        if key in seen:
            return walk[seen[key] + 1 :]
        seen[key] = len(walk) - 1


def public_attendance_figures(run: Run) -> DataFrame:
    """Patients seen per month, district, age and gender, with totals, as published.

    Only counts per month are rounded in one task; the number of districts, age bands and genders
    bounds them.
    """
    seen = run.attendance_days(None, run.period.yesterday)
    patients = seen.select("person_id", F.trunc("visit_day", "month").alias("month")).distinct()
    people = demographics(run.src, run.period.as_of).select("person_id", "age_bracket", "gender")
    known = attach_site(patients, run.site_dim()).join(people, "person_id", "left")
    group = ["month", "district", "age_bracket", "gender"]
    known = known.na.fill({"age_bracket": "unknown", "gender": "NA"})
    counts = known.groupBy(*group).agg(F.count(F.lit(1)).alias("patients"))

    def publish(cells: pd.DataFrame) -> pd.DataFrame:
        table = cells.pivot(index="district", columns=["age_bracket", "gender"], values="patients")
        counted = table.notna().to_numpy()
        rounded = round_with_totals(table.fillna(0).to_numpy().astype(np.int64))
        districts, kinds = list(table.index), list(table.columns)
        rows = [(districts[i], *kinds[j], rounded[i, j]) for i, j in np.argwhere(counted)]
        rows += [(None, *kind, n) for kind, n in zip(kinds, rounded.sum(axis=0))]
        rows += [(district, None, None, n) for district, n in zip(districts, rounded.sum(axis=1))]
        rows.append((None, None, None, rounded.sum()))
        out = pd.DataFrame(rows, columns=["district", "age_bracket", "gender", "patients"])
        out.insert(0, "month", cells["month"].iloc[0])
        return out

    return counts.groupBy("month").applyInPandas(
        publish, "month date, district string, age_bracket string, gender string, patients bigint"
    )
