import json
from dataclasses import replace

import pytest

from shelfcast import cli
from shelfcast.models.boosted import BoostedTrees
from shelfcast.models.boosting import TreeSettings
from shelfcast.operators.evaluation import score
from shelfcast.operators.folds import WalkForward
from shelfcast.plans import quality_sql, reports, sales_sql
from shelfcast.plans.baseline_sql import BEST_SELLER_ACCURACY
from shelfcast.settings import MODELS, Settings, apply_overrides
from tests.support import assert_same_table, run_sql

SMALL_MODEL_SETTINGS = Settings(trees=TreeSettings(n_estimators=100))


def get_best_seller(data_dir):
    return run_sql(f"FROM ({sales_sql.TOP_SKUS}) WHERE rank = 1", data_dir)[
        "stockcode"
    ][0].as_py()


@pytest.fixture
def first_fold_fails(monkeypatch):
    original_fit = BoostedTrees.fit

    def fit_or_fail_first_fold(model, train_df, layout):
        if train_df.first().fold == 0:
            raise RuntimeError("out of memory")
        return original_fit(model, train_df, layout)

    monkeypatch.setattr(BoostedTrees, "fit", fit_or_fail_first_fold)


def test_exploratory_report_tables_match_reference_sql(spark, awkward_dir, output):
    reports.exploratory_report(spark, awkward_dir, output.path)
    reference_queries = {
        "quality_report": quality_sql.QUALITY_REPORT,
        "rule_violations": quality_sql.RULE_VIOLATIONS,
        "dataset_overview": quality_sql.DATASET_OVERVIEW,
        "preview": sales_sql.PREVIEW,
        "daily_totals": sales_sql.DAILY_TOTALS,
        "moving_averages": sales_sql.MOVING_AVERAGES,
        "weekday_profile": sales_sql.WEEKDAY_PROFILE,
        "month_profile": sales_sql.MONTH_PROFILE,
        "top_skus": sales_sql.TOP_SKUS,
        "top_countries": sales_sql.TOP_COUNTRIES,
        "clipped_histogram": sales_sql.CLIPPED_HISTOGRAMS,
        "box_summary": sales_sql.BOX_PLOT_STATS,
        "daily_correlations": sales_sql.DAILY_CORRELATIONS,
    }
    for table_name, query in reference_queries.items():
        assert_same_table(output.read(table_name), run_sql(query, awkward_dir))
    assert "repeat another" in output.read("quality_report_text").first().text


def test_nested_overrides_are_merged_with_defaults():
    merged = apply_overrides(Settings(), {"folds": {"horizon": 7}, "tune": True})
    assert merged == replace(Settings(), folds=WalkForward(3, 90, 7, 30), tune=True)
    for invalid in (
        {"trees": {"booster": "dart"}},
        {"models": ["other"]},
        {"folds": {"step": 0}},
    ):
        with pytest.raises(ValueError):
            apply_overrides(Settings(), invalid)


def test_tuning_can_be_enabled_per_model():
    assert list(map(Settings(tune=["seasonal_trend"]).tunes, MODELS[1:])) == [
        True,
        False,
    ]
    with pytest.raises(ValueError, match="tuned"):
        Settings(tune=["naive_seasonal"])


def test_cli_applies_settings_only_to_configurable_jobs(
    spark, awkward_dir, tmp_path, output, capsys
):
    settings_path = tmp_path / "settings.yaml"
    settings_path.write_text("folds: {n_folds: 1, horizon: 5}")
    args = [
        "--data",
        awkward_dir,
        "--output",
        output.path,
        "--settings",
        str(settings_path),
    ]
    assert cli.main(["naive_backtest", *args]) == 0
    assert output.read("result").first().n == output.read("predictions").count() == 5
    with pytest.raises(SystemExit):
        cli.main(["top_skus", *args])
    assert "takes no settings" in capsys.readouterr().err
