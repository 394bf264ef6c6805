"""Column expressions shared by the jobs: money, dates and text keys."""

from innkeep.functions.money import money, net_x100, round_money
from innkeep.functions.dates import month_bounds, nights
from innkeep.functions.text import ci_key, full_name, phonebook_key

__all__ = [
    "ci_key",
    "full_name",
    "money",
    "month_bounds",
    "net_x100",
    "nights",
    "phonebook_key",
    "round_money",
]
