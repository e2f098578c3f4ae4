"""Test rerunning the collection stages and upserting loads into the stored tables."""

import pytest
from shoplens.plans.collection.dimensions import ProductCatalog, StoreDimension
from shoplens.sources.responses import read_responses
from shoplens.sources.tables import read_table
from shoplens.sql_specs import load_spec
from tests.support import (
    CRAWL_START,
    assert_same_rows,
    make_product_row,
    make_response_row,
    run_duckdb_sql,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def crawl_dir(tmp_path) -> str:
    """Write a crawl of four products: one complete, and one each missing a shop response, a seller and valid details."""
    listings = [
        {
            "id": product_id,
            "name": f'"{product_id}",\n',
            "url_path": f"p?spid={product_id}",
        }
        for product_id in (1, 2, 3, 4)
    ]
    seller = {"current_seller": {"id": 9}}
    return write_tables(
        tmp_path / "data",
        root_categories=[{"root_id": 1, "root_name": "Books"}],
        category_responses=[
            make_response_row(1, {"data": [{"id": 5, "name": "Novels"}]}, root_id=1)
        ],
        listing_pages=[make_response_row(1, {"data": listings}, category_id=5, page=1)],
        product_details=[
            make_response_row(1, {"price": 10, **seller}, product_id=1, spid="1"),
            make_response_row(2, {"price": 20, **seller}, product_id=2, spid="2"),
            make_response_row(3, {"price": 30}, product_id=3, spid="3"),
            *[make_response_row(4, "<html>", product_id=4, spid="4")] * 2,
        ],
        shop_responses=[
            make_response_row(
                1,
                {"data": {"seller": {"total_follower": 7}}},
                store_id=9,
                product_id=1,
                spid="1",
            )
        ],
        shop_performance=[make_response_row(1, {"return_rate_l4w": "2%"}, store_id=9)],
        raw_products=[
            make_product_row(1, product_id=1, price=8.0),
            make_product_row(2, product_id=2, price=9.0, crawled_at=CRAWL_START),
        ],
    )


def test_store_upsert_is_idempotent_and_order_independent(spark, odd_dir, out):
    response_dfs = [
        read_responses(spark, odd_dir, name)
        for name in ("shop_responses", "shop_performance")
    ]
    stores = StoreDimension(out)
    for day in (3, 1, 2, 1):
        stores.load(*(df.where(f"day(fetched_at) = {day}") for df in response_dfs))
    assert_same_rows(
        stores.read().toArrow(),
        run_duckdb_sql(load_spec("upsert_store_dimension"), odd_dir),
    )


def test_merge_details_is_idempotent(spark, crawl_dir, out):
    catalog = ProductCatalog(out)
    catalog.add_crawls(read_table(spark, crawl_dir, "raw_products"))
    for _ in range(2):
        catalog.merge_details(read_responses(spark, crawl_dir, "product_details"))
        stored_rows = collect_sorted(
            catalog.read().select("product_id", "action", "previous_price", "price")
        )
        assert stored_rows == [
            (1, "updated", 8, 10),
            (2, "kept", 9, 9),
            (3, "inserted", None, 30),
        ]
