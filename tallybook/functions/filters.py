"""Predicates that select the conformed legs included in reporting."""

from tallybook.channels import channel_has_trait
from tallybook.functions.classify import rules
from tallybook.functions.expressions import is_in, is_true, literal

# Source system codes: the closed bet status, the settled bet results, and the state code for in-house bets.
CLOSED = "c"
SETTLED_RESULTS = ("won", "lost", "void")
HOUSE_STATE = "fd"

HAS_DAY = "settled_day_local IS NOT NULL"
IS_CLOSED = f"bet_status = {literal(CLOSED)}"
HAS_RESULT = is_in("bet_result", SETTLED_RESULTS)

# For channels that take in-house bets, exclude legs whose state code is the in-house code or null.
IN_CUSTOMER_STATE = f"(NOT {channel_has_trait('has_house_state')} OR state_code <> {literal(HOUSE_STATE)})"

# Always exclude test accounts. Handling of a null test flag depends on the channel.
IS_REAL_ACCOUNT = f"(NOT is_test_account OR (is_test_account IS NULL AND NOT {channel_has_trait('unflagged_is_test')}))"

IS_SETTLED = f"({IS_CLOSED} AND {HAS_RESULT})"
IS_REPORTABLE = f"({IS_SETTLED} AND {IN_CUSTOMER_STATE} AND {IS_REAL_ACCOUNT})"

# Filters a leg must pass to be included in the marts, in evaluation order, mapped to their exclusion reasons.
EXCLUSION_REASON_BY_FILTER = {
    HAS_DAY: "no_day",
    IS_CLOSED: "not_closed",
    HAS_RESULT: "other_result",
    IN_CUSTOMER_STATE: "excluded_state",
    IS_REAL_ACCOUNT: "test_account",
}
REPORTING_OUTCOME = rules(
    {
        f"NOT {is_true(predicate)}": reason
        for predicate, reason in EXCLUSION_REASON_BY_FILTER.items()
    },
    "reported",
)
