"""Test ties, boundary values and nulls against hand-computed results, not the reference SQL."""

import math
from datetime import date, datetime
from itertools import count

import pytest

from tests.support import write_tables
from tillwise.jobs import discover_jobs

_id_counter = count()

HUGE, TINY = "1" + "0" * 40, "0." + "0" * 30 + "1"


def make_sale(price, **columns):
    """Build a delivered, single-item order row for any table. ``columns`` overrides defaults."""
    sale_id = str(next(_id_counter))
    return {
        "order_id": sale_id,
        "order_item_id": sale_id,
        "order_status": "delivered",
        "order_purchase_timestamp": "2024-05-10 12:00:00",
        "product_id": "p",
        "price": price,
        "freight_value": "0",
        **columns,
    }


def make_category_sale(category, price, **columns):
    return make_sale(
        price, product_id=category, product_category_name=category, **columns
    )


@pytest.fixture
def run(spark, tmp_path_factory, warehouse):
    """Run a job on sales rows or named tables and return the selected columns as sorted tuples."""

    def run_job(job_name, columns, sales=(), **tables):
        table_names = (
            "orders",
            "order_items",
            "products",
            "customers",
            "order_reviews",
        )
        tables = {**dict.fromkeys(table_names, sales), **tables}
        source_dir = write_tables(tmp_path_factory.mktemp("source"), **tables)
        job = discover_jobs()[job_name]
        job_kwargs = (
            {"warehouse": warehouse} if "warehouse" in job.__annotations__ else {}
        )
        rows = job(spark, source_dir, **job_kwargs).select(columns.split()).collect()
        return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])

    return run_job


def test_staging_validates_sign_of_arbitrary_precision_amounts(run):
    items = [
        make_sale("1000000000000000"),
        make_sale("0.00000000001"),
        make_sale(HUGE),
        make_sale(TINY),
    ]
    items += [
        make_sale("5", freight_value="-0.00000000001"),
        make_sale("0.000", freight_value="-0.0"),
    ]
    assert run("staged_order_items", "price reject_reason", items) == [
        (0, "bad_price"),
        (1e-31, None),
        (1e-11, None),
        (5, "bad_freight"),
        (1e15, None),
        (1e40, None),
    ]
    payments = [
        make_sale(None, payment_type="boleto", payment_value=value)
        for value in (HUGE, "1e3")
    ]
    assert run("staged_payments", "payment_value", order_payments=payments) == [(1e40,)]


def test_aggregates_include_arbitrary_precision_amounts(run):
    items = [
        make_category_sale("a", TINY),
        make_category_sale("b", "10"),
        make_category_sale("c", HUGE),
    ]
    profile = run(
        "price_range_profile",
        "price_min price_max price_zero_negativo price_avg",
        items,
    )
    assert profile == [(1e-31, 1e40, 0, 1e40 / 3)]
    expected_prices = [(1e-31,), (10,), (1e40,)]
    assert run("category_freight_margin", "revenue", items) == expected_prices
    assert run("category_price_segments", "median", items) == expected_prices
    assert run("category_revenue_top20", "total_revenue", items) == [
        (0,),
        (10,),
        (1e40,),
    ]


def test_country_bounds_are_inclusive_and_no_violations_yields_null(run):
    columns = ("geolocation_lat", "geolocation_lng", "geolocation_state")
    points = [
        ("5.27", "-34.79", "SP"),
        ("-33.75", "-73.981", "sp"),
        ("n/a", None, None),
    ]
    points = [dict(zip(columns, point, strict=True)) for point in points]
    metrics = "total total_states invalid_lat invalid_lng invalid_states"
    assert run("geolocation_checks", metrics, geolocation=points) == [
        (3, 2, None, 1, 1)
    ]


def test_null_keys_count_as_duplicates_and_empty_string_is_valid_key(run):
    sellers = [{"seller_id": key} for key in ("a", "a", "A", "", None, None)]
    actual = run(
        "duplicate_keys", "tabela total unique_ids duplicatas", sellers=sellers
    )
    assert actual[-2:] == [("products", 0, 0, 0), ("sellers", 6, 3, 3)]


def test_means_round_half_up_and_labels_round_half_even(run):
    values = {
        "a": ["1.00", "1.01"],
        "b": ["2.5"],
        "c": ["1250000"],
        "d": ["-0.4"],
        "e": ["n/a"],
    }
    payments = [
        {"payment_type": k, "payment_value": v} for k in values for v in values[k]
    ]
    columns = "payment_type avg_ticket ticket_label revenue_label"
    assert run("payment_ticket_report", columns, order_payments=payments) == [
        ("a", 1.01, "R$ 1", "R$ 0.0M"),
        ("b", 2.5, "R$ 2", "R$ 0.0M"),
        ("c", 1250000, "R$ 1.250.000", "R$ 1.2M"),
        ("d", -0.4, "R$ -0", "R$ -0.0M"),
        ("e", None, None, None),
    ]


def test_price_band_includes_upper_bound_and_grade_includes_lower_bound(run):
    scores = {
        "0": "1",
        "50": "4",
        "50.01": "3",
        "100": "4",
        "10000": "3.49",
        "10000.01": "5",
    }
    sales = [
        make_category_sale(price, price, review_score=score)
        for price, score in scores.items()
    ]
    assert run("price_band_satisfaction", "band_no total satisfaction", sales) == [
        (1, 1, "good"),
        (2, 2, "fair"),
        (6, 1, "poor"),
    ]


def test_price_on_inner_bin_edge_falls_in_upper_bin(run):
    edges = [f"{0.07 * step + 0.1:.2f}" for step in range(51)]
    items = [make_sale(price) for price in [*edges, *[edges[-1]] * 3]]
    expected = [*((bin_number, 1) for bin_number in range(1, 50)), (50, 5)]
    assert run("price_histogram", "bin total", items) == expected


def test_price_on_iqr_fence_or_in_single_item_category_is_not_outlier(run):
    prices = {"a": "0.55 0.7 0.75 0.8 0.95", "b": "0.54 0.7 0.7 0.8 0.96"}
    sales = [
        make_category_sale(category, price)
        for category in prices
        for price in prices[category].split()
    ]
    flags = run(
        "item_price_outlier_flags", "flag price", [*sales, make_category_sale("c", "9")]
    )
    assert [row for row in flags if row[0] != "within"] == [
        ("above", 0.96),
        ("below", 0.54),
    ]


def test_freight_ratio_at_threshold_is_not_flagged(run):
    charges = {"a": ["0.1", "0.2"], "b": ["0.1", "0.15"], "c": ["0.1", "0.21"]}
    sales = [
        make_category_sale(k, "0.5", freight_value=v)
        for k in charges
        for v in charges[k]
    ]
    assert run(
        "category_freight_margin", "freight_ratio_pct flagged adjust_price", sales
    ) == [
        (25, False, False),
        (30, True, False),
        (31, True, True),
    ]


def test_sellers_with_equal_mean_price_share_rank(run):
    prices = {"a": ["0.1", "0.2"], "b": ["0.15"] * 3, "c": ["0.16"]}
    sales = [
        make_sale(price, seller_id=seller)
        for seller in prices
        for price in prices[seller]
    ]
    ranks = run("seller_price_position", "seller_id price_rank", sales)
    assert ranks == [("a", 1), ("b", 1), ("c", 3)]


def test_detects_mistyped_price_with_only_two_sales(run):
    columns = "price median_price direction product_items"
    assert run("mistyped_prices", columns, [make_sale("1"), make_sale("100")]) == [
        (1, 50.5, "below", 2)
    ]


def test_reconciliation_tolerates_one_cent_difference(run):
    paid = {"a": "0.31", "b": "0.29", "c": "0.311", "d": "n/a"}
    rows = [
        make_sale("0.1", freight_value="0.2", order_id=k, payment_value=paid[k])
        for k in paid
    ]
    actual = run(
        "payment_reconciliation", "order_id difference issue", rows, order_payments=rows
    )
    assert actual == [("c", 0.011, "overpaid"), ("d", -0.3, "underpaid")]


def test_equal_spend_gets_equal_monetary_score(run):
    prices = {"a": ["0.1", "0.2"], "b": ["0.3"], "c": ["0.29"], "d": ["1"], "e": ["2"]}
    sales = [
        make_sale(v, customer_id=k, customer_unique_id=k)
        for k in prices
        for v in prices[k]
    ]
    assert run(
        "customer_rfm_scores", "customer_unique_id r_score f_score m_score", sales
    ) == [
        ("a", 1, 5, 2),
        ("b", 1, 1, 2),
        ("c", 1, 1, 1),
        ("d", 1, 1, 4),
        ("e", 1, 1, 5),
    ]


def test_sale_uses_latest_valid_cost_as_of_purchase_time(run, warehouse):
    noon = datetime(2024, 5, 10, 12)
    history = [
        (datetime(2024, 1, 1), "4"),
        (noon, "9"),
        (noon, "0.1"),
        (noon, "0"),
        (noon, "n/a"),
    ]
    history.append((noon.replace(second=1), "7"))
    costs = [
        {
            "entry_id": entry_id,
            "product_id": "p",
            "valid_from": valid_from,
            "unit_cost": cost,
        }
        for entry_id, (valid_from, cost) in enumerate(history)
    ]
    times = [
        "2023-12-31 23:59:59",
        "2024-05-10 11:59:59",
        str(noon),
        "2024-09-01 00:00:00",
        None,
    ]
    sales = [
        make_sale("0.3", freight_value="0.2", order_purchase_timestamp=time)
        for time in times
    ]

    columns = "items costed_items revenue cost profit loss_items"
    assert run("product_margin_mart", columns, sales, product_costs=costs) == [
        (5, 3, 0.9, 11.1, -10.8, 2)
    ]
    assert warehouse.read("marts.category_margins").first().profit == -10.8
    assert warehouse.read("audit.rejected_product_costs").count() == 2
    assert warehouse.read("audit.uncosted_items").count() == 2


def test_lateness_uses_calendar_date_and_invalid_timestamps_are_audited(run, warehouse):
    deliveries = {
        "2024-05-10 11:00:00": "5",
        "2024-05-12 23:59:59": "4",
        "2024-05-13 00:00:00": "0",
    }
    sales = [
        make_sale("1", order_delivered_customer_date=delivered_at, review_score=score)
        | {"order_estimated_delivery_date": "2024-05-12 00:00:00"}
        for delivered_at, score in deliveries.items()
    ]
    assert run("delivery_performance_mart", "*", sales) == [
        (date(2024, 5, 1), None, 2, 1, 2.5, pytest.approx(2.95), 4, None)
    ]
    assert (
        warehouse.read("audit.untimed_deliveries").first().reason
        == "delivered_before_purchase"
    )


def test_addresses_are_standardized_and_validated_by_mode_of_distinct_geolocations(
    run, warehouse
):
    def make_rows(prefix, addresses):
        columns = [
            f"{prefix}_{field}" for field in ("id", "zip_code_prefix", "city", "state")
        ]
        return [
            dict(zip(columns, (str(n), *row), strict=True))
            for n, row in enumerate(addresses)
        ]

    points = [("01234", "Vila", "SP")] * 3 + [
        ("1234", "são  tomé", "sp"),
        ("00007", "한", None),
    ]
    sellers = [
        (" 1234\n", "\tSA\N{COMBINING TILDE}O TOMÉ ", "sp "),
        ("1234", "VILA", "SP"),
        ("1234", "Øst", "rj"),
        ("7", "한", "SP"),
        ("123456", " ", "SP"),
    ]
    tables = {
        "geolocation": make_rows("geolocation", points),
        "sellers": make_rows("seller", sellers),
    }
    assert run(
        "address_standardization", "party_id zip_code_prefix city status", **tables
    ) == [
        ("0", "01234", "sao tome", "ok"),
        ("1", "01234", "vila", "city_differs"),
        ("2", "01234", "Øst", "state_differs"),
        ("3", "00007", "".join(map(chr, (0x1112, 0x1161, 0x11AB))), "unverified"),
        ("4", None, None, "incomplete"),
    ]
    audit_rows = warehouse.read("audit.doubtful_addresses").collect()
    assert {row.raw_city for row in audit_rows} == {"VILA", "Øst", "한", " "}


def test_price_elasticity_controls_for_seasonality(run):
    """Two products swap prices 10% apart. The pricier one sells 20% less; May demand is higher."""
    monthly_sales = [
        ("a", 4, "100", 10),
        ("b", 4, "110", 8),
        ("a", 5, "110", 24),
        ("b", 5, "100", 30),
    ]
    list_prices = [
        {
            "entry_id": i,
            "product_id": product_id,
            "valid_from": datetime(2024, month, 1),
            "list_price": price,
        }
        for i, (product_id, month, price, _) in enumerate(monthly_sales)
    ]
    sales = [
        make_sale(
            price,
            product_id=product_id,
            order_purchase_timestamp=f"2024-0{month}-15 12:00:00",
        )
        for product_id, month, price, quantity in monthly_sales
        for _ in range(quantity)
    ]
    actual = run(
        "list_price_elasticity",
        "products items elasticity",
        sales,
        list_prices=list_prices,
    )
    assert actual == [(2, 72, pytest.approx(math.log(0.8) / math.log(1.1), rel=0.01))]
