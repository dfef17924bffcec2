from decimal import Decimal

from tablewright.jobs.products.margins import gross_margin_product
from tests.awkward import write_tables
from tests.support import bag, day, rows


def test_margin_excludes_cancelled_orders_and_lines_without_cost(spark, tmp_path):
    """Order 1 has revenues 100, 25 and 40 with costs 60, 30 and unknown. Order 2 is cancelled; 3 has only a line."""
    versions = [
        (1, "placed", day(2)),
        (2, "placed", day(2)),
        (2, " CANCELLED ", day(3)),
    ]
    lines = [
        (1, 1, 7, 2, 50),
        (1, 1, 7, 2, 50),
        (1, 2, 7, 1, 25),
        (1, 3, 8, 1, 40),
        (2, 1, 7, 9, 50),
        (3, 1, 8, 1, 5),
    ]
    input_dir = write_tables(
        tmp_path,
        raw_orders=[
            {
                "order_id": order,
                "status": status,
                "order_date": day(2),
                "updated_at": updated_at,
            }
            for order, status, updated_at in versions
        ],
        raw_order_lines=[
            {
                "order_id": order,
                "line_no": line,
                "product_id": product,
                "quantity": units,
                "unit_price": Decimal(price),
            }
            for order, line, product, units, price in lines
        ],
        raw_products=[
            {"product_id": product, "product_type": "tools"} for product in (7, 8)
        ],
        product_costs=[{"product_id": 7, "unit_cost": Decimal(30)}],
    )
    assert rows(gross_margin_product(spark, input_dir)) == bag(
        (day(1), "tools", 3, 1, 165, 125, 90, 35, 0.28),
        (None, "tools", 1, 0, 5, 0, 0, 0, None),
    )
