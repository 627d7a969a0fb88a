"""Accepted values for the shop's categorical columns."""

# Payment methods with a dedicated amount column in the orders mart.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

# The order lifecycle, from checkout to return.
STATUS_DESCRIPTIONS = {
    "placed": "not sent yet",
    "shipped": "on its way",
    "completed": "delivered",
    "return_pending": "announced as a return",
    "returned": "back with the shop",
}
ORDER_STATUSES = tuple(STATUS_DESCRIPTIONS)

# Statuses of delivered orders with a pending or completed return.
RETURN_STATUSES = ("return_pending", "returned")
