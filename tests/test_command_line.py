"""Tests for the command-line interface and view queries."""

import pytest

from tests.support import rows
from tillflow import __main__ as command_line
from tillflow.jobs import discover_jobs
from tillflow.plans import views
from tillflow.sources.shop import open_shop


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    return lambda *args: command_line.main(args)


def test_help_lists_every_job(command, capsys):
    with pytest.raises(SystemExit):
        command("--help")
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_directory_and_clock_arguments_to_job(command, sample, out, capsys):
    command(
        "trending_products",
        sample,
        "--output-dir",
        out,
        "--clock",
        "2030-05-06T07:00",
        "--show",
        "1",
    )
    assert "2030-05-06 08:00:00" in capsys.readouterr().out


def test_publishes_read_only_job_result_to_output_dir(spark, command, make_shop, out):
    command(
        "valid_discounts",
        make_shop(discounts=[{}, {"is_active": False}]),
        "--output-dir",
        out,
    )
    assert rows(open_shop(spark, out)["valid_discounts"], "discount_id") == [(1,)]


def test_views_support_sql_and_case_insensitive_lookups(spark, make_shop):
    input_dir = make_shop(
        products=[{"product_name": "Đèn"}, {}],
        warehouses=[{"city": "Hà Nội"}, {}],
        product_storage=[{}, {"storage_id": 2}, {"product_id": 2}],
        customer_products=[{"kind": "review"}, {"kind": "review", "product_id": 2}],
    )
    assert rows(
        views.product_inventory(spark, input_dir, product_id=2), "stock_id"
    ) == [(3,)]
    assert rows(
        views.product_reviews(spark, input_dir, product_id=1), "product_name"
    ) == [("Đèn",)]
    assert rows(
        views.product_inventory(spark, input_dir, city="HÀ NỘI"), "stock_id"
    ) == [(1,), (3,)]
    assert rows(
        views.product_inventory(spark, input_dir, product_name="đèn"), "stock_id"
    ) == [(1,), (2,)]
    assert rows(
        views.sql_lookup(
            spark,
            input_dir,
            "SELECT stock_id FROM product_inventory WHERE warehouse_city = 'Town'",
        )
    ) == [(2,)]
