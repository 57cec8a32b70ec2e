"""Email delivery of stored alerts."""

from __future__ import annotations

import smtplib
import ssl
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from email.message import EmailMessage

from tickerloom.sinks.store import ALERTS, QuoteStore

# An alert raised again by a rerun, for the same ticker and price, is a duplicate.
_ALERT_DEDUP_KEY = ["hour_key", "side", "ticker", "price"]


@dataclass(frozen=True)
class Mailer:
    """An SMTP client for a server that supports STARTTLS."""

    host: str
    sender: str
    recipient: str
    user: str
    password: str = field(repr=False)
    port: int = 587
    connect: Callable[[str, int], smtplib.SMTP] = field(
        default=smtplib.SMTP, repr=False
    )

    @contextmanager
    def session(self) -> Iterator[Callable[[str, str], None]]:
        """Open an authenticated SMTP session and yield a ``send(subject, body)`` function."""
        with self.connect(self.host, self.port) as server:
            server.starttls(context=ssl.create_default_context())
            server.login(self.user, self.password)

            def send(subject: str, body: str) -> None:
                message = EmailMessage()
                message["From"], message["To"] = self.sender, self.recipient
                message["Subject"] = subject
                message.set_content(body)
                server.send_message(message)

            yield send


def mail_new_alerts(
    store: QuoteStore, mailer: Mailer, hours: Iterable[str] | None = None
) -> int:
    """Email the unsent alerts for ``hours`` (default: all) and return the number sent.

    There are at most two alerts per hour. They are marked as sent only after sending, so a mail
    server failure neither loses an alert nor affects the load that raised it.
    """
    hours = None if hours is None else list(hours)
    unsent_df = store.alerts.read(hours).join(
        store.sent_alerts.read(hours), _ALERT_DEDUP_KEY, "left_anti"
    )
    alerts = unsent_df.select(*ALERTS.names).orderBy("hour_key", "side").collect()
    if not alerts:
        return 0
    sent = []
    try:
        with mailer.session() as send:
            for alert in alerts:
                send(alert.subject, alert.body)
                sent.append(alert)
    finally:
        if sent:
            store.sent_alerts.append(store.spark.createDataFrame(sent, ALERTS))
    return len(sent)
