"""The eight fixed reports, in Spark SQL over the published marts.

Each report reads marts registered as views under their published names.
Suites: ``stage1`` (market), ``stage2`` (top lists) and ``all``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

SUITES = {
    "stage1": ("stage1_genre_top10", "stage1_decade_trend", "stage1_runtime_bins"),
    "stage2": ("stage2_genre_structure", "stage2_votes_bins", "stage2_core_profile", "stage2_decade_genre_hotspots"),
}
SUITES["all"] = SUITES["stage1"] + SUITES["stage2"] + ("cross_stage_genre_bias",)

REQUIRED_MARTS = {
    "stage1_genre_top10": ("mart_stage1_genre_rating",),
    "stage1_decade_trend": ("mart_stage1_decade_rating",),
    "stage1_runtime_bins": ("mart_stage1_runtime_bins",),
    "stage2_genre_structure": ("mart_stage2_genre_structure",),
    "stage2_votes_bins": ("mart_stage2_votes_bins",),
    "stage2_core_profile": ("mart_stage2_core_profile",),
    "stage2_decade_genre_hotspots": ("mart_stage2_decade_genre_hotspots",),
    "cross_stage_genre_bias": ("mart_stage2_genre_structure", "mart_stage1_genre_rating"),
}


def report_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def selected_reports(suite: str) -> tuple[str, ...]:
    if suite not in SUITES:
        raise ValueError(f"unknown suite {suite!r}; choose one of {sorted(SUITES)}")
    return SUITES[suite]


def required_marts(suite: str) -> list[str]:
    out: list[str] = []
    for r in selected_reports(suite):
        for m in REQUIRED_MARTS[r]:
            if m not in out:
                out.append(m)
    return out
