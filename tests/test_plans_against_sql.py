"""Check that every plan expressible in SQL returns the same columns, types and rows as its reference query."""

import pytest

from pitchledger.plans import analysis, intake, reports, serving, upkeep
from pitchledger.plans.sql import statement
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql, get_sql_rows

ORDERED_PLANS = [
    reports.matches_per_competition,
    reports.goals_per_competition,
    reports.top_scorers,
    reports.top_xg,
    reports.best_pass_completion,
    reports.top_tacklers,
    reports.score_reconciliation,
    reports.corrected_matches,
]
WINDOWED_PLANS = [
    analysis.match_timeline,
    analysis.league_table,
    analysis.player_form,
    analysis.player_team_spells,
    analysis.player_percentiles,
    analysis.progressive_passes,
    analysis.chance_creation,
    analysis.possession_chains,
]
OTHER_PLANS = [
    reports.player_event_counts,
    reports.player_match_stats,
    reports.player_season_stats,
    reports.first_corrected_match_summary,
    analysis.team_match_stats,
    analysis.transfer_components,
    analysis.xg_calibration,
    analysis.pitch_zones,
    analysis.pass_network,
    analysis.frequent_pass_pairs,
    intake.scan_source_files,
    upkeep.correction_diff,
    upkeep.export_effects,
    upkeep.audit_warehouse,
    upkeep.audit_duplicate_event_ids,
    upkeep.audit_manifest_consistency,
    upkeep.audit_references,
    upkeep.warehouse_status,
    serving.player_directory,
    serving.dashboard_rollup,
    serving.export_json,
]
WRITE_PLANS = [
    upkeep.upsert_matches,
    upkeep.delete_matches,
    upkeep.partial_metric_refresh,
    upkeep.metric_refresh_cycle,
    upkeep.purged_row_counts,
    upkeep.repaired_row_counts,
]


@pytest.mark.parametrize("plan", WINDOWED_PLANS)
def test_splitting_large_window_partitions_preserves_results(
    spark, awkward, tiny_windows, plan
):
    assert_matches_sql(plan(spark, awkward), awkward, plan.__name__)


def test_compaction_preserves_row_counts_per_season(spark, dataset):
    layout_df = upkeep.compact_warehouse(spark, dataset)
    assert_matches_sql(layout_df.drop("n_files"), dataset, "season_row_counts")
    assert layout_df.where("n_files < 1").isEmpty()


@pytest.mark.parametrize("dataset", ["sample", "awkward"], indirect=True)
def test_sql_over_all_five_views(spark, dataset):
    assert_matches_sql(
        serving.season_overview(spark, dataset), dataset, "season_overview"
    )


@pytest.mark.costly
def test_metric_audit_counts_stale_rows_after_merge(spark, dataset):
    ctes = ", ".join(
        f"match_{name} AS ({statement(f'merged_{name}')})"
        for name in ("headers", "rosters", "events")
    )
    keys_by_grain = {
        "match": ("match_id", "player_id"),
        "season": ("player_id", "competition", "season"),
    }
    expected = []
    for grain, key_cols in keys_by_grain.items():
        name = f"player_{grain}_stats"
        versions = (
            get_sql_rows(dataset, name),
            run_sql(dataset, f"WITH {ctes} FROM ({statement(name)})").to_pylist(),
        )
        old, new = (
            {tuple(map(row.get, key_cols)): row for row in version}
            for version in versions
        )
        for stage, stored in (("stale", old), ("refreshed", new)):
            expected.append(
                {
                    "stage": stage,
                    "table_name": name,
                    "stored_rows": len(stored),
                    "expected_rows": len(new),
                }
                | {
                    "missing_keys": len(new.keys() - stored),
                    "extra_keys": len(stored.keys() - new),
                }
                | {
                    "differing_keys": sum(
                        stored[key] != new[key] for key in stored.keys() & new
                    )
                }
                | {"repeated_keys": 0, "passed": stored == new}
            )
    assert_rows_equal(upkeep.metric_audits(spark, dataset), expected)
