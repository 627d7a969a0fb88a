"""Seed definitions for the CSV exports of the shop's three raw tables."""

from martwright.sources.schemas import TABLE_COLUMNS
from martwright.sources.seeds import Seed

CUSTOMERS_SEED = Seed("raw_customers", TABLE_COLUMNS["raw_customers"])
ORDERS_SEED = Seed("raw_orders", TABLE_COLUMNS["raw_orders"], line_end="\r\n")
PAYMENTS_SEED = Seed("raw_payments", TABLE_COLUMNS["raw_payments"])

SHOP_SEEDS = (CUSTOMERS_SEED, ORDERS_SEED, PAYMENTS_SEED)
