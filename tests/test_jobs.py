"""Tests for the outputs of the exploration, preparation and analysis jobs and their handling of missing columns."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from shoplens.__main__ import main
from shoplens.catalog import JOBS
from shoplens.plans.exploration import queries as exploration
from shoplens.plans.preparation.queries import prepare_train_test
from shoplens.plans.preparation.stages import PreparationPipeline
from shoplens.sources.csv_files import read_csv_as_text
from shoplens.sources.tables import read_table
from shoplens.sql_specs import load_spec
from tests.support import (
    simulate_partial_write,
    create_indexed_df,
    run_duckdb_sql,
    collect_sorted,
    get_file_mtimes,
)


def test_model_inputs_match_processed_rows_scaled_with_training_statistics(
    spark, odd_dir, out
):
    prepared_pdf = (
        prepare_train_test(spark, odd_dir, out.root)
        .toArrow()
        .sort_by("row_id")
        .to_pandas()
    )
    processed_pdf = (
        run_duckdb_sql(load_spec("build_processed_table"), odd_dir)
        .sort_by("row_id")
        .to_pandas()
    )
    is_train = prepared_pdf["split"] == "train"
    assert (~is_train).sum() == math.ceil(len(processed_pdf) / 5)
    assert list(prepared_pdf.drop(columns="split")) == list(processed_pdf)
    for name, values in processed_pdf.items():
        if (
            name not in ("row_id", "quantity_sold", "category_flags", "origin_flags")
            and not values.isin([0, 1]).all()
        ):
            values = values.fillna(0)
            values = (values - values[is_train].min()) / (np.ptp(values[is_train]) or 1)
        np.testing.assert_allclose(
            prepared_pdf[name].tolist(), values.tolist(), atol=1e-9, err_msg=name
        )

    imputation_report = out.read_report("filled_values")
    null_count = sum(
        column.null_count for column in out.read("cleaned").toArrow().columns
    )
    assert imputation_report["missing_cells_after"]["texts"] == null_count
    assert imputation_report["filled"]["neighbours"]["total_follower"] > 0
    assert "has_video" in out.read_report("binary_columns")["left_unscaled"]

    stage_mtimes = {
        name: get_file_mtimes(out.path(name))
        for name in ("cleaned", "processed", "full")
    }
    simulate_partial_write(out.path("test"))
    rerun_pdf = (
        prepare_train_test(spark, odd_dir, out.root)
        .toArrow()
        .sort_by("row_id")
        .to_pandas()
    )
    assert rerun_pdf.equals(prepared_pdf)
    assert {
        name: get_file_mtimes(out.path(name)) for name in stage_mtimes
    } == stage_mtimes


def test_split_applies_new_options_when_output_folder_has_existing_split(
    spark, odd_dir, out
):
    initial_pdf = prepare_train_test(spark, odd_dir, out.root).toArrow().to_pandas()
    cleaned_mtimes = get_file_mtimes(out.path("cleaned"))
    options = [
        "--option=test_share=0.5",
        "--option=seed=7",
        "--option=unscaled=price,image_count",
    ]
    main(["prepare_train_test", "--data", odd_dir, "--out", out.root, *options])
    test_pdf = out.read("test").toArrow().to_pandas()
    assert (
        len(test_pdf) == math.ceil(len(initial_pdf) / 2) and test_pdf["price"].max() > 2
    )
    assert not set(initial_pdf.query("split == 'test'")["row_id"]) <= set(
        test_pdf["row_id"]
    )
    assert get_file_mtimes(out.path("cleaned")) == cleaned_mtimes


def test_preparation_skips_rules_for_missing_columns(spark, odd_dir, out):
    raw_df = create_indexed_df(
        spark, price=[1, 2, 3, 4, math.nan], quantity_sold=[0, 5, math.nan, 2, 9]
    )
    train_df, test_df = PreparationPipeline(out).run(
        raw_df, read_table(spark, odd_dir, "origin_aliases")
    )
    assert train_df.columns == ["row_id", "price", "quantity_sold", "price_vs_category"]
    assert (train_df.count(), test_df.count()) == (4, 1)


def test_cli_runs_job_with_options(spark, odd_dir, out, capsys):
    main(
        [
            "apply_fitted_scaling",
            "--data",
            odd_dir,
            "--out",
            out.root,
            "--option",
            "new_from=2030-01-01",
        ]
    )
    assert "is_new" in capsys.readouterr().out
    assert collect_sorted(
        out.read("results/apply_fitted_scaling").select("is_new").distinct()
    ) == [(False,)]
    assert Path(out.path("caps.json")).exists()


def test_imported_csv_is_readable_by_downstream_jobs(spark, tmp_path, out):
    lines = [
        "\ufeffproduct_id,product_name,price,image_count,notes",
        '12.0,"hot, ""new""",1.2k,3.0,',
        "13,,5,,x",
    ]
    (tmp_path / "crawl.csv").write_bytes("\r\n".join(lines).encode())
    command = [
        "import_products_csv",
        "--data",
        str(tmp_path / "crawl.csv"),
        "--out",
        out.root,
    ]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    imported_df = read_table(spark, out.root, "raw_products").select(
        "product_id", "product_name", "price", "image_count"
    )
    assert collect_sorted(imported_df) == [
        (12, 'hot, "new"', None, 3),
        (13, None, 5, None),
    ]

    main(["title_features", "--data", out.root, "--out", out.root, "--csv"])
    first_row = collect_sorted(
        read_csv_as_text(spark, out.path("results/title_features_csv"))
    )[0]
    assert first_row == ("0", "1", "[0,0,0,0,1,0,0,0,0,0,0,0]", "10", "2")


def test_cli_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["split_train_test", "--data", "anywhere", "--option", "sead=1"])
    assert "has no option sead; it has: seed" in capsys.readouterr().err
