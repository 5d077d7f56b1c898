from datetime import date, datetime
from decimal import Decimal

from hearthbook.operators.budgets import BudgetPolicy
from hearthbook.plans import budgets
from hearthbook.sources import catalog
from tests.builders import metering, tag
from tests.support import sorted_rows, write_tables

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1) for month in (1, 2, 3))
METERING = [
    metering(60, datetime(2025, 1, 2)),
    metering(-20, datetime(2025, 1, 2)),
    metering(10, datetime(2025, 1, 3)),
    metering(None, datetime(2025, 1, 4)),
    metering(55, datetime(2025, 1, 5)),
    metering(-90, datetime(2025, 1, 6)),
    metering(100, FEBRUARY),
]
TAGS = [tag("LENDING_WH", "agent")] * 2


def test_enforcement_uses_cumulative_spend_and_is_idempotent(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", warehouse_metering=METERING, resource_tags=TAGS
    )
    expected = {
        ("notify", datetime(2025, 1, 3), 50),
        ("revoke", datetime(2025, 1, 5), 105),
        ("notify", FEBRUARY, 100),
        ("revoke", FEBRUARY, 100),
    }
    columns = "action", "action_ts", "credits_spent"
    for _ in range(2):
        assert (
            set(
                sorted_rows(
                    budgets.budget_enforcement(spark, data_dir, store_dir=store.folder),
                    *columns
                )
            )
            == expected
        )
    outbox_rows = sorted_rows(store.table(catalog.BUDGET_OUTBOX).read(), *columns)
    assert sorted(outbox_rows) == sorted(
        {*expected, ("reinstate", FEBRUARY, 0), ("reinstate", MARCH, 0)}
    )


def test_refund_does_not_restore_access(spark, tmp_path):
    data_dir = write_tables(tmp_path, warehouse_metering=METERING, resource_tags=TAGS)
    access_state_df = budgets.budget_access_state(spark, data_dir)
    assert sorted_rows(access_state_df, "valid_from", "valid_to", "access_state") == [
        (JANUARY, datetime(2025, 1, 5), "granted"),
        (datetime(2025, 1, 5), FEBRUARY, "revoked"),
        (FEBRUARY, MARCH, "revoked"),
    ]


def test_resource_matching_multiple_tags_is_counted_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        warehouse_metering=[
            metering(1, JANUARY, "BOTH"),
            metering(2, JANUARY, "TEAM"),
            metering(4, JANUARY, "NONE"),
        ],
        resource_tags=[
            tag("BOTH", "agent"),
            tag("BOTH", "credit", "TEAM"),
            tag("TEAM", "credit", "TEAM"),
        ],
    )
    policy = BudgetPolicy(
        extra_tags=(("agent", "TEAM", "credit"),), monthly_limit=Decimal(10)
    )
    assert sorted_rows(budgets.budget_attribution(spark, data_dir, policy=policy)) == [
        ("agent", date(2025, 1, 1), 3, 2, 7)
    ]
