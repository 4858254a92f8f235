"""The command line drives the same plans as the library."""

from __future__ import annotations

from sipsentry.__main__ import main
from sipsentry.jobs import table_path
from sipsentry.sources.tables import read_findings


def test_daily_rerun_and_dedupe(spark, tables, scratch):
    from sipsentry.session import fresh_folder

    knowledge = table_path(tables, "service_knowledge")
    quarantine = fresh_folder(spark, "quarantine")
    first = main(["daily", "--knowledge", knowledge, "--sink", scratch, "--as-of", "2026-10-20",
                  "--quarantine", quarantine])
    assert spark.read.parquet(quarantine).select("stat_time").distinct().count() == 1
    assert first["run_day"] == "2026-10-15" and first["n_findings"] == 33
    main(["daily", "--knowledge", knowledge, "--sink", scratch, "--as-of", "2026-10-20"])
    assert read_findings(spark, scratch).count() == 66
    main(["rerun", "--knowledge", knowledge, "--sink", scratch, "--as-of", "2026-10-20"])
    assert read_findings(spark, scratch).count() == 33
    main(["backfill", "--knowledge", knowledge, "--sink", scratch, "--from", "2026-10-14", "--to", "2026-10-15"])
    main(["dedupe", "--sink", scratch, "--out", f"{scratch}-clean"])
    stored = read_findings(spark, f"{scratch}-clean")
    assert stored.count() == stored.distinct().count()
