"""Test the CLI. Addresses, the access token and mail credentials are dummy values."""

from unittest import mock

import pytest

from tests.services import watchlist
from tests.support import (
    H0,
    body,
    run,
    values,
)
from tickerloom import cli
from tickerloom.sinks.mail import Mailer
from tickerloom.sources.tables import table_pattern


def command(name, /, *words, **options):
    flags = [arg for key, value in options.items() for arg in (f"--{key}", str(value))]
    cli.main([name, *words, *flags])


def test_mail_reads_credentials_from_environment(spark, store, monkeypatch):
    monkeypatch.setenv("SMTP_USER", "made-up-user")
    monkeypatch.setenv("SMTP_PASSWORD", "made-up-password")
    addresses = {
        "host": "mail.invalid",
        "sender": "a@x.invalid",
        "recipient": "b@x.invalid",
    }
    with mock.patch.object(cli, "mail_new_alerts", return_value=0) as mock_send:
        command("mail", store=store.root, hours=H0, **addresses)
    _, mailer, hours = mock_send.call_args.args
    assert mailer == Mailer(
        **addresses, user="made-up-user", password="made-up-password"
    )
    assert hours == [H0]


def test_stream_applies_threshold_options(spark, awkward_dir, tmp_path):
    paths = {"checkpoint": tmp_path / "checkpoint", "target": tmp_path / "alerts"}
    command(
        "stream",
        "alerts",
        landing=table_pattern(awkward_dir, "raw_quotes"),
        low=-9,
        **paths,
    )
    alerts_df = spark.read.parquet(str(paths["target"]))
    assert all(
        price < -9 for price in values(alerts_df.filter("side = 'buy'"), "price")
    )
    assert not alerts_df.filter("side = 'sell'").isEmpty()


def test_list_prints_every_query_with_description(capsys):
    command("list")
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.find_queries())
    assert all(line.endswith(".") for line in lines)
