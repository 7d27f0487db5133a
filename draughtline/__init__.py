"""Build bulk cargo voyages from port agent reports and AIS port calls with Apache Spark."""

from draughtline.plans.publish import publish_voyages, published
from draughtline.plans.run import VoyageRun
from draughtline.session import start_session
from draughtline.settings import CRUDE, GRAIN, DraughtRule, Settings
from draughtline.sources.tables import Tables
from draughtline.voyages.history import store_calls, stored_calls, update_calls

__all__ = [
    "CRUDE",
    "GRAIN",
    "DraughtRule",
    "Settings",
    "Tables",
    "VoyageRun",
    "publish_voyages",
    "published",
    "start_session",
    "store_calls",
    "stored_calls",
    "update_calls",
]
