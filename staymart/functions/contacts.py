"""Clean guest-entered contact details and derive the guest id from them."""

from collections.abc import Sequence

from staymart.functions.sql import literal
from staymart.functions.text import digits_only, strip, surrogate_key, upper_first

# Staff enter their own email when a guest provides none; such addresses must not identify a guest.
STAFF_EMAIL_FRAGMENTS = ("staffmail",)

# Identifies test bookings when found anywhere in a name or at the start of an email address.
TEST_BOOKING_MARKER = "test"

_EMAIL_PATTERN = r"\A[a-z0-9._%+-]{2,}+@[a-z0-9-]{2,}+(?:\.[a-z0-9-]{2,}+)++\z"

# Matches an email address in free text. The lookbehind keeps the search linear-time on long unbroken words.
_EMAIL_SEARCH_PATTERN = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
)

# Words are separated by whitespace and by ASCII punctuation other than an apostrophe, a backtick or '='.
_WORD_OR_SEPARATOR_PATTERN = r"(?s)(?:[^\p{IsWhite_Space}\p{Punct}]|['`=])++|."


def clean_name(name: str) -> str:
    """Capitalise each word of a name. Returns null for names under two characters and for test bookings."""
    lowered = f"lower({strip(name)})"
    tokens = f"regexp_extract_all({lowered}, {literal(_WORD_OR_SEPARATOR_PATTERN)}, 0)"
    capitalized = f"transform({tokens}, word -> {upper_first('word')})"
    is_valid = f"length({lowered}) >= 2 AND NOT contains({lowered}, {literal(TEST_BOOKING_MARKER)})"
    return f"CASE WHEN {is_valid} THEN array_join({capitalized}, '') END"


def clean_email(
    email: str, blocked_fragments: Sequence[str] = STAFF_EMAIL_FRAGMENTS
) -> str:
    """Trim and lowercase an email. Returns null if it is malformed, a test address or contains a blocked fragment."""
    lowered = f"lower({strip(email)})"
    conditions = [
        f"{lowered} RLIKE {literal(_EMAIL_PATTERN)}",
        f"NOT startswith({lowered}, {literal(TEST_BOOKING_MARKER)})",
        *(
            f"NOT contains({lowered}, {literal(fragment.lower())})"
            for fragment in blocked_fragments
        ),
    ]
    return f"CASE WHEN {' AND '.join(conditions)} THEN {lowered} END"


def clean_phone(phone: str) -> str:
    """Normalise a phone number to ``+`` followed by digits. Returns null if it contains letters or is too short.

    A number with the duplicated country code ``+2020`` only has that prefix corrected and keeps its spacing.
    """
    trimmed = strip(phone)
    return (
        f"CASE WHEN {trimmed} = '' OR {trimmed} RLIKE '[A-Za-z]' THEN NULL"
        f" WHEN startswith({trimmed}, '+2020') THEN concat('+20', substr({trimmed}, 6))"
        f" WHEN length({trimmed}) >= 8 THEN concat('+', {digits_only(trimmed)}) END"
    )


def extract_first_email(text: str) -> str:
    """Extract the first email address in a text, preserving case. Returns null if there is none."""
    return f"regexp_substr({text}, {literal(_EMAIL_SEARCH_PATTERN)})"


def guest_key(email: str, phone: str, first_name: str, last_name: str) -> str:
    """Build a guest's surrogate key from cleaned details. Null unless there is an email, or a phone and a name."""
    is_identifiable = f"{email} IS NOT NULL OR ({phone} IS NOT NULL AND coalesce({first_name}, {last_name}) IS NOT NULL)"
    return f"CASE WHEN {is_identifiable} THEN {surrogate_key(email, phone, first_name, last_name)} END"
