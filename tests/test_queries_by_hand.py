"""Test queries end to end on small inputs with hand-computed expected results."""

import math

from shoplens.catalog import JOBS
from tests.support import make_product_row, collect_sorted, write_tables


def test_segment_models_are_compared_on_shared_samples_only(spark, tmp_path):
    columns = (
        "sample_id",
        "segment",
        "model",
        "quantity_sold_ground_truth",
        "quantity_sold_predicted",
    )
    rows = [
        *[
            (1, "low", "own", 1.0, -5.0),
            (1, "low", "own", 1.0, 2.0),
            (1, "all", "full", 1.0, 4.0),
        ],
        *[(2, "low", "own", 1.0, 2.0), (2, "all", "full", 1.0, 0.0)],
        *[(3, "low", "own", 0.0, 9.0), (3, "all", "full", 0.0, math.nan)],
        *[(4, "high", "wild", 3.0, 1e200), (4, "all", "full", 3.0, 3.0)],
    ]
    data_dir = write_tables(
        tmp_path,
        saved_predictions=[dict(zip(columns, row, strict=True)) for row in rows],
    )
    assert collect_sorted(JOBS["segmentation_gain"](spark, data_dir)) == [
        ("high", "wild", "full", 1, None, 0, None, 0, 1),
        ("low", "own", "full", 2, 1, math.sqrt(5), math.sqrt(5) - 1, 1, 0),
    ]


def test_separators_determine_countries_parsed_from_origin(spark, tmp_path):
    origins = [
        "Peru - Chile",
        "Peru - Chile",
        "peru;PERU",
        "peru|chile",
        "Chile/",
        None,
    ]
    aliases = [
        {"spelling": name.lower(), "country": name} for name in ("Peru", "Chile")
    ]
    rows = [make_product_row(i, origin=origin) for i, origin in enumerate(origins)]
    data_dir = write_tables(tmp_path, raw_products=rows, origin_aliases=aliases)
    comparison_df = JOBS["origin_separator_comparison"](spark, data_dir)
    assert collect_sorted(comparison_df) == [
        ("Chile", 2, 1, 3, 3),
        ("Other", 3, 4, 3, 4),
        ("Peru", 2, 1, 2, 4),
    ]


def test_chart_series_labels_and_displayed_entries(spark, tmp_path, out):
    def make_row(category: int, i: int) -> dict:
        values = {
            "price": float(i),
            "quantity_sold": float(i % 2),
            "image_count": category * 40 + i,
        }
        name_and_rating = {
            "product_name": "HOT" if i < 20 else "plain",
            "rating_average": 5.0 if i < 20 else 4.0,
        }
        return make_product_row(
            category * 40 + i,
            category_root_name=f"root {category}",
            **values,
            **name_and_rating,
        )

    data_dir = write_tables(
        tmp_path, raw_products=[make_row(*divmod(row_id, 40)) for row_id in range(360)]
    )
    series_df = JOBS["research_chart_series"](spark, data_dir, out.root)
    assert collect_sorted(
        series_df.where("chart = 'image_count' AND place < 3").select("label")
    ) == [
        ("0–71.800",),
        ("71.800–143.600",),
    ]
    assert series_df.where("chart = 'keywords' AND place = 1").first()[2:] == (
        "Hot",
        1,
        True,
    )
    assert [entry[:2] for entry in out.read("charts/weak_price").collect()] == [
        (8, "root 7"),
        (9, "root 8"),
    ]


def test_official_store_effect_aggregates_by_group_and_reports_unmatched_roots(
    spark, tmp_path, out
):
    sales = [(1, 5.0), (1, 5.0), (0, 1.0), (0, 1.0), (None, 3.0)]
    rows = [
        make_product_row(i, is_official=flag, quantity_sold=sold)
        for i, (flag, sold) in enumerate(sales)
    ]
    rows.append(make_product_row(9, category_root_name="Toys", quantity_sold=2.0))
    groups = [{"root_name": "BOOKS", "category_group": "Media"}]
    data_dir = write_tables(tmp_path, raw_products=rows, category_groups=groups)
    assert collect_sorted(JOBS["official_store_effect"](spark, data_dir, out.root)) == [
        ("Media", 0, 3, 1),
        ("Media", 1, 2, 5),
    ]
    assert collect_sorted(out.read("roots_without_group")) == [("Toys",)]
