"""End-to-end CLI tests, from publishing through retention."""

import shutil
from datetime import date, timedelta

import pytest

from logweir.cli import PASSWORD_ENV_VAR, SECRET_ENV_VAR, main
from logweir.sources.datasets import SCHEMAS
from logweir.sources.store import LogStore, write_logs
from logweir.streaming.totals import SenderStatus
from tests.builders import make_entries_df, make_entry, make_df
from tests.compare import collect_sorted_values


def test_publish_ingest_monitor_compact_and_expire(
    spark, tmp_path, awkward_dir, capsys
):
    def run_cli(command):
        main(command.split(), spark)

    broker_dir = tmp_path / "broker"
    store = LogStore(spark, str(tmp_path / "store"))
    run_cli(
        f"publish --flows {awkward_dir}/traffic_flows.parquet --target {broker_dir}"
    )
    run_cli(
        f"ingest --source {broker_dir} --store {store.path} --progress {tmp_path}/progress --prefix syslog_lab --once"
    )
    run_cli(
        f"ingest-batch --source {broker_dir} --store {tmp_path}/nightly --positions {tmp_path}/positions --group g"
    )
    run_cli(
        f"monitor --kind senders --source {broker_dir} --folder {tmp_path}/senders --once"
    )
    run_cli(f"compact --store {store.path} --today 9999-01-01")
    n_lines = sum(
        collect_sorted_values(
            SenderStatus(spark, f"{tmp_path}/senders").read(), "n_lines"
        )
    )
    run_cli(f"expire --store {store.path} --today 9999-01-01")
    assert "syslog_lab-" in capsys.readouterr().out
    assert (
        store.read().count()
        == LogStore(spark, f"{tmp_path}/nightly").read().count()
        == n_lines
        > 0
    )
    run_cli(f"expire --store {store.path} --today 9999-01-01 --delete")
    assert store.indices() == []


def test_rejects_missing_options(spark, tmp_path, monkeypatch):
    with pytest.raises(SystemExit):
        main(["ingest", "--source", str(tmp_path)], spark)
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    command = f"ingest-to-search --source {tmp_path} --hosts http:one.invalid:1 --user u --progress {tmp_path}/p"
    with pytest.raises(ValueError, match="password"):
        main(command.split(), spark)


def test_rejects_keep_days_for_non_alert_monitor(spark, tmp_path):
    with pytest.raises(SystemExit, match="keep-days"):
        main(
            f"monitor --kind senders --source {tmp_path} --folder {tmp_path}/senders --keep-days 7".split(),
            spark,
        )


def test_expire_by_policy_fails_and_lists_directories_it_cannot_delete(
    spark, tmp_path, capsys
):
    write_logs(make_entries_df(spark, [make_entry(1)]), str(tmp_path / "earlier"))
    store_dir = shutil.copytree(tmp_path / "earlier", tmp_path / "store")
    make_df(spark, [("short", "sys*", 1, 2)], SCHEMAS["index_policies"]).write.parquet(
        str(tmp_path / "policies")
    )
    with pytest.raises(SystemExit, match="incomplete"):
        main(
            f"expire --store {store_dir} --policies {tmp_path}/policies --today 2024-03-03 --delete".split(),
            spark,
        )
    assert (
        f"still on disk: {store_dir}/index_name=syslog-2024-03-01/"
        in capsys.readouterr().out
    )
    assert LogStore(spark, str(store_dir)).indices() == []


def test_expire_dry_run_lists_every_index(spark, tmp_path, monkeypatch, capsys):
    index_counts = [
        (f"syslog-{date(2000, 1, 1) + timedelta(days)}", 1) for days in range(1500)
    ]
    monkeypatch.setattr(
        LogStore,
        "counts",
        lambda _, name: make_df(
            spark, index_counts, f"index_name string, {name} bigint"
        ),
    )
    main(["expire", "--store", str(tmp_path)], spark)
    assert capsys.readouterr().out.count("syslog-") == 1500


def test_publish_stream_ingest_in_group_and_pseudonymize(
    spark, tmp_path, awkward_dir, monkeypatch
):
    def run_cli(command):
        main(command.replace("~", str(tmp_path)).split(), spark)

    (tmp_path / "flows").mkdir()
    shutil.copy(f"{awkward_dir}/traffic_flows.parquet", tmp_path / "flows")
    run_cli("publish-stream --flows ~/flows --target ~/broker --progress ~/sent --once")
    run_cli(
        "ingest-in-group --source ~/broker --store ~/store --positions ~/positions --progress ~/read --job a --once"
    )
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret"):
        run_cli("pseudonymize --store ~/store --copy ~/copy")
    monkeypatch.setenv(SECRET_ENV_VAR, "made up for the test")
    run_cli("pseudonymize --store ~/store --copy ~/copy")
    source_ips, pseudonyms = (
        collect_sorted_values(LogStore(spark, f"{tmp_path}/{name}").read(), "source_ip")
        for name in ("store", "copy")
    )
    assert (
        len(pseudonyms) == len(source_ips) > 0
        and len(set(pseudonyms)) == len(set(source_ips))
        and not set(pseudonyms) & set(source_ips)
    )
