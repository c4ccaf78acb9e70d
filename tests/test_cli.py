import pytest

from tests.batches import DIRTY_BATCH, SECOND_BATCH
from tests.support import line, collect_rows, collect_values
from tillhouse.cli import main


@pytest.fixture
def run(spark, lake, capsys):
    """Return a function that runs a CLI command on the lake and returns its exit code and stdout."""

    def run_command(name, *args):
        return (
            main([name, lake.root, *map(str, args)], spark),
            capsys.readouterr().out.strip(),
        )

    return run_command


def test_ingest_load_and_repair_end_to_end(run, deliver, lake, tmp_path):
    dirty_path = deliver("dirty.csv", DIRTY_BATCH)
    second_path = deliver("second.csv", SECOND_BATCH)
    assert run("create") == (0, "")
    assert run("ingest", dirty_path, "--now", "2025-03-03", "--cleaning", "always") == (
        0,
        "loaded 11 rows; dropped 0 malformed, 6 invalid (date: 2, quantity: 3, price: 3), 1 repeated",
    )
    assert run("load-warehouse", "--calendar", "2023-01-01..2024-12-31") == (
        0,
        "inserted 8 facts",
    )
    for _ in range(2):
        run("ingest", second_path, "--now", "2025-04-01")
    assert run("undo-reloads") == (0, "undid 1 loads")
    assert run("load-warehouse", "--since", "2025-04-01") == (0, "inserted 1 facts")
    assert run("apply-corrections") == (0, "corrected 1 facts")
    assert "fact_sales/data/write=" in run("compact", "warehouse.fact_sales")[1]
    assert (
        "1600.99" in run("sql", "SELECT sum(total_amount) FROM warehouse_fact_sales")[1]
    )
    assert "|11 " in run("sql", "SELECT count(*) FROM stg_sales")[1]
    assert run("export", tmp_path / "export")[0] == 0
    assert (
        run("product-history") == (0, "") and lake.product_history.read().count() == 4
    )


def test_failed_checks_return_nonzero_exit_code(run, deliver, inbox):
    assert run("freshness")[0] == 1
    assert run("daily-marts", deliver("dirty.csv", DIRTY_BATCH)) == (0, "")
    assert run("freshness")[0] == 0
    assert run("watch", inbox) == (0, "")
    assert run("test", "--models", "stg_sales") == (
        1,
        "FAILED unique(stg_sales.sale_id): 9",
    )
    assert run("build-marts", "--models", "fact_sales", "--test") == (
        1,
        "FAILED unique(fact_sales.sale_id): 8",
    )
    assert run("certify") == (0, "")
    assert run("extend-fact", 1) == (0, "appended 16 facts")


def test_load_dry_run_on_snapshot(spark, run, deliver, inbox, lake, tmp_path):
    def run_query(name):
        assert (
            main(
                [
                    "query",
                    name,
                    str(tmp_path / "monday"),
                    "--output",
                    str(tmp_path / name),
                ],
                spark,
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / name))

    run("ingest", deliver("dirty.csv", DIRTY_BATCH))
    assert run("snapshot", inbox, tmp_path / "monday") == (0, "")
    assert collect_rows(run_query("ingest_audit")) == [
        ("dirty.csv", 18, 0, 7, True, 6, 1, 11)
    ]
    assert run_query("ingest_quarantine").count() == 7
    assert run_query("warehouse_load").count() == 7 and not lake.fact_sales.exists()


def test_audit_reports_run_directly_on_lake(spark, run, deliver, inbox, tmp_path):
    run("ingest", deliver("dirty.csv", DIRTY_BATCH))
    assert run("report", "skipped_sales", "--output", tmp_path / "skipped") == (0, "")
    assert collect_values(spark.read.parquet(str(tmp_path / "skipped")), "saleid") == [
        "10",
        "11",
        "14",
        "4",
    ]
    assert "|dirty.csv  |18 " in run("report", "ingest_audit", "--inbox", inbox)[1]
    with pytest.raises(ValueError, match="needs an inbox"):
        run("report", "ingest_audit")


def test_staging_view_is_queryable_after_catalog_schemas_are_dropped(
    spark, run, deliver
):
    run("ingest", deliver("dirty.csv", DIRTY_BATCH))
    assert run("build-marts", "--schema-prefix", "own_") == (0, "")
    for schema in ("staging", "analytics", "raw"):
        spark.sql(f"DROP SCHEMA own_{schema} CASCADE")
    run("ingest", deliver("second.csv", SECOND_BATCH))
    counts_sql = "SELECT concat(count(*), '/', (SELECT count(*) FROM own_analytics.fact_sales)) FROM own_staging.stg_sales"
    assert "|11/8 " in run("sql", counts_sql)[1]


def test_repair_and_lookup_commands(run, deliver, lake):
    run(
        "audited-load",
        deliver(
            "a.csv",
            [line(saleid=n, location=name) for n, name in enumerate(["Bonn", "bonn"])],
        ),
    )
    assert run("merge-locations") == (0, "1 spellings are merged")
    assert run("sales-of", "location_id", 1)[1].count("2024-01-06") == 2
    assert run("withdraw", lake.raw.read().first().batch_id) == (0, "withdrew 2 facts")
    assert "2024-01-06" not in run("sales-of", "date_id", "2024-01-06")[1]
