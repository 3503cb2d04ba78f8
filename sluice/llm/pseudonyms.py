"""Format-preserving pseudonyms for personal data in texts.

Card, account and phone numbers, addresses of machines, national ids and dates keep their format:
their digits run through a keyed Feistel permutation of all values of that format, so equal
values get equal pseudonyms in every document and different values stay different. Mail
addresses become a keyed token. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.minhash import bind

ROUNDS = 8

MAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
#: Addresses given to users' machines begin with 2, 3 or f; further groups of zeros may be left out once.
IPV6 = (
    r"(?<![\w:.])[23fF][0-9A-Fa-f]{3}(?:(?::[0-9A-Fa-f]{1,4}){7}"
    r"|(?::[0-9A-Fa-f]{1,4}){0,5}:(?::[0-9A-Fa-f]{1,4}){1,6}|(?::[0-9A-Fa-f]{1,4}){0,6}::)(?![\w:]|\.\d)"
)
#: Account numbers (IBAN), in one piece or in groups of four.
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]*\d)[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![./-]?\d)"
NATIONAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)"
CARD = r"\d(?:[ -]?\d){12,18}"
#: Cards in the usual layouts can stand beside other numbers; in any other grouping they stand alone.
CARD_LAYOUT = r"(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{4,5}|\d{4}-\d{6}-\d{4,5})(?!\d)"
CARD_ALONE = rf"(?<![\d-]){CARD}(?![ -]?\d)"
#: Ten digits follow +1. Other countries' numbers vary in length, so they end before a date or a card.
PHONE_ABROAD = (
    r"(?<![\d+])\+(?:1[ .-]?(?:\(\d{3}\)|\d(?:[ .-]?\d){2})(?:[ .-]?\d){7}(?!\.?\d)"
    rf"|\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:[ .-]?(?!{DATE}|{CARD_LAYOUT})\d{{2,4}}){{2,4}}(?!\.?\d))"
)
#: Numbers without a country code: an area code in brackets, or one kind of separator.
PHONE_HOME = (
    r"(?<![\d.+-])(?:(?:1[ .-])?\([2-9]\d{2}\)[ .-]?\d{3}[ .-]?\d{4}|\(0\d{1,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}"
    r"|(?:1-)?[2-9]\d{2}-\d{3}-\d{4}|(?:1\.)?[2-9]\d{2}\.\d{3}\.\d{4})(?![.-]?\d)"
)
PHONE = f"(?:{PHONE_ABROAD}|{PHONE_HOME})"
ANY = f"{MAIL}|{IPV6}|(?=[\\d+(])(?:{IP}|{DATE}|{NATIONAL}|{PHONE}"

# Two factors of the number of days from 1900-01-01 to 2099-12-31.
DAYS = (17, 4297)
#: Six of ten days are above 12, so fewer than one date in 10^15 needs more steps.
DATE_STEPS = 40


def _keyed(key: str, purpose: str, value: Column) -> Column:
    """A keyed 60-bit number of a value."""
    return F.conv(F.substring(F.sha2(F.concat(F.lit(f"{key}|{purpose}|"), value, F.lit(f"|{key}")), 256), 1, 15), 16, 10).cast("long")


def permute(key: str, purpose: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """Permute all pairs (left, right), 0 <= left < left_size, 0 <= right < right_size, by a keyed Feistel network.

    Halves may differ in size: every round adds a keyed number of one half to the other,
    modulo its size, which can be undone round by round.
    """

    def one_round(pair: Column, i: Column) -> Column:
        on_left = i % 2 == 1
        add = _keyed(key, purpose, F.concat_ws("|", i, F.when(on_left, pair["r"]).otherwise(pair["l"])))
        return F.struct(
            F.when(on_left, (pair["l"] + add % left_size) % left_size).otherwise(pair["l"]).alias("l"),
            F.when(on_left, pair["r"]).otherwise((pair["r"] + add % right_size) % right_size).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round)


def permute_digits(key: str, purpose: str, digits: Column) -> Column:
    """Permute all digit strings of one length (2 to 36 digits)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda count: F.rpad(F.lit("1"), count + 1, "0").cast("long")
    pair = permute(key, purpose, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), size(half), size(n - half))
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), n - half, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string; a valid number's is a multiple of 10."""
    doubled = lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    return F.aggregate(F.transform(each, doubled), F.lit(0), lambda a, b: a + b)


def refill(shape: Column, digits: Column) -> Column:
    """Put new digits into the places of the old ones, keeping separators."""
    parts = F.split(F.regexp_replace(shape, r"\d", "\u0001"), "\u0001")
    return F.array_join(F.transform(parts, lambda p, i: F.concat(p, F.substring(digits, i + 1, F.lit(1)))), "")


def _card(key: str, m: Column, digits: Column) -> Column:
    body = permute_digits(key, "card", F.substring(digits, F.lit(1), F.length(digits) - 1))

    def with_check(b: Column) -> Column:
        check = (10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10
        return refill(m, F.concat(b, check.cast("string")))

    return F.transform(F.array(body), with_check)[0]


def _phone(key: str, m: Column, digits: Column) -> Column:
    """Keep the country code or the leading 0 or 1 of a number without one, permute the rest."""
    country = F.length(F.regexp_extract(m, r"^\+(\d{1,3})(?=[ .(-])", 1))
    country = F.when(country > 0, country).when(m.startswith("+") | digits.rlike("^[01]"), 1).otherwise(0)
    return refill(m, F.concat(F.substring(digits, F.lit(1), country), permute_digits(key, "phone", F.substring(digits, country + 1, F.length(digits)))))


def _ip(key: str, m: Column, digits: Column) -> Column:
    byte = F.transform(F.split(m, r"\."), lambda b: b.cast("int"))
    pair = permute(key, "ip", byte[0] * 256 + byte[1], byte[2] * 256 + byte[3], F.lit(65536), F.lit(65536))
    dotted = lambda p: F.concat_ws(".", F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)
    return F.transform(F.array(pair), dotted)[0]


def _groups(m: Column) -> Column:
    """The eight 16-bit groups of an IPv6 address, with left out zeros put back."""
    side = lambda n: F.filter(F.split(F.get(F.split(m, "::"), F.lit(n)), ":"), lambda g: g != "")
    head, tail = side(0), F.coalesce(side(1), F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), F.greatest(8 - F.size(head) - F.size(tail), F.lit(0)))
    return F.transform(F.concat(head, zeros, tail), lambda g: F.conv(g, 16, 10).cast("long"))


def _ipv6(key: str, m: Column, digits: Column) -> Column:
    """Permute the network half, then the host half shifted by a keyed number of its network.

    Hosts of one network stay in one network. The first digit stays, so that the result is such an address again.
    """
    word, short = 1 << 32, 1 << 28

    def hosts(g: Column) -> Column:
        shift = _keyed(key, "ipv6 network", F.concat_ws(":", g[0], g[1], g[2], g[3])) % word
        return permute(key, "ipv6 host", (g[4] * 65536 + g[5] + shift) % word, g[6] * 65536 + g[7], F.lit(word), F.lit(word))

    def nets(g: Column) -> Column:
        return permute(key, "ipv6", (g[0] * 65536 + g[1]) % short, g[2] * 65536 + g[3], F.lit(short), F.lit(word))

    def written(p: Column) -> Column:
        first = F.conv(F.substring(m, 1, 1), 16, 10).cast("long") * short
        words = F.array(p["net"]["l"] + first, p["net"]["r"], p["host"]["l"], p["host"]["r"])
        halves = F.flatten(F.transform(words, lambda w: F.array(F.floor(w / 65536), w % 65536)))
        return F.array_join(F.transform(halves, lambda h: F.lower(F.hex(h))), ":")

    return bind(_groups(m), lambda g: bind(F.struct(nets(g).alias("net"), hosts(g).alias("host")), written))


def _valid_ipv6(m: Column, digits: Column) -> Column:
    return F.size(_groups(m)) == 8


def _rest_of_97(account: Column) -> Column:
    """The remainder that checks an account number: country and check digits last, letters as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")
    values = F.transform(signs, lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)


def _valid_iban(m: Column, digits: Column) -> Column:
    return (_rest_of_97(m) == 1) & (F.length(digits) >= 4)


def _iban(key: str, m: Column, digits: Column) -> Column:
    """Keep the letters, permute the digits behind the check digits and compute new check digits."""
    body = permute_digits(key, "iban", F.substring(digits, F.lit(3), F.length(digits)))
    check = lambda b: F.lpad((98 - _rest_of_97(refill(m, F.concat(F.lit("00"), b)))).cast("string"), 2, "0")
    return bind(body, lambda b: refill(m, F.concat(check(b), b)))


def _day_first(m: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", F.substring(m, 7, 4), F.substring(m, 4, 2), F.substring(m, 1, 2)), "yyyy-MM-dd")


def _month_first(m: Column) -> Column:
    """The date of ``12/31/1999``; null where the day can come first."""
    date = F.try_to_date(F.concat_ws("-", F.substring(m, 7, 4), F.substring(m, 1, 2), F.substring(m, 4, 2)), "yyyy-MM-dd")
    return F.when(m.contains("/") & _day_first(m).isNull(), date)


def _as_date(m: Column) -> Column:
    return F.when(m.rlike(r"^\d{4}-"), F.try_to_date(m, "yyyy-MM-dd")).otherwise(F.coalesce(_day_first(m), _month_first(m)))


def _date(key: str, m: Column, digits: Column) -> Column:
    """Permute all days from 1900 to 2099.

    Where the month comes first, the permutation is repeated until the day is above 12 again, so
    that no pseudonym can be read as one of another date.
    """
    day = F.datediff(_as_date(m), F.lit("1900-01-01").cast("date"))
    start = F.struct(F.floor(day / DAYS[1]).alias("l"), (day % DAYS[1]).cast("long").alias("r"))
    new = lambda p: F.date_add(F.lit("1900-01-01").cast("date"), (p["l"] * DAYS[1] + p["r"]).cast("int"))
    once = lambda p: permute(key, "date", p["l"], p["r"], F.lit(DAYS[0]), F.lit(DAYS[1]))
    again = lambda p, i: F.when((i > 1) & (F.day(new(p)) > 12), p).otherwise(once(p))

    def written(p: Column) -> Column:
        iso, slashes = m.rlike(r"^\d{4}-"), m.contains("/")
        return F.when(iso, F.date_format(new(p), "yyyy-MM-dd")).when(slashes, F.date_format(new(p), "dd/MM/yyyy")).otherwise(F.date_format(new(p), "dd.MM.yyyy"))

    walked = lambda: F.aggregate(F.sequence(F.lit(1), F.lit(DATE_STEPS)), start, again)
    return F.when(_month_first(m).isNotNull(), bind(walked(), lambda p: F.date_format(new(p), "MM/dd/yyyy"))).otherwise(bind(once(start), written))


def _mail(key: str, m: Column, digits: Column) -> Column:
    token = lambda part, value: F.substring(F.sha2(F.concat(F.lit(f"{key}|{part}|"), F.lower(value)), 256), 1, 12)
    return F.concat(F.lit("u"), token("user", m), F.lit("@d"), token("domain", F.substring_index(m, "@", -1)), F.lit(".example"))


def _valid_ip(m: Column, digits: Column) -> Column:
    return F.forall(F.split(m, r"\."), lambda b: b.cast("int") <= 255)


def _valid_date(m: Column, digits: Column) -> Column:
    return F.coalesce(F.year(_as_date(m)).between(1900, 2099), F.lit(False))


def _valid_card(m: Column, digits: Column) -> Column:
    return luhn_sum(digits) % 10 == 0


def _cards(text: Column) -> Column:
    """The distinct valid card numbers of a text, as written there.

    Layouts are tried at the start of every number, also inside another match, because only the
    Luhn sum tells which of several neighbouring numbers make up the card.
    """
    valid = lambda pattern: F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda c: _valid_card(c, F.regexp_replace(c, r"\D", "")))
    both = F.struct(valid(rf"(?<!\d)(?=({CARD_LAYOUT}))").alias("usual"), valid(f"({CARD_ALONE})").alias("alone"))
    whole = lambda b: F.filter(b["alone"], lambda c: ~F.exists(b["usual"], lambda u: c.contains(u)))
    return F.array_distinct(bind(both, lambda b: F.concat(b["usual"], whole(b))))


def _accounts(text: Column) -> Column:
    """The distinct valid account numbers of a text, as written there."""
    found = F.regexp_extract_all(text, F.lit(f"({IBAN})"), F.lit(1))
    return F.array_distinct(F.filter(found, lambda a: _valid_iban(a, F.regexp_replace(a, r"\D", ""))))


def _always(m: Column, digits: Column) -> Column:
    return F.lit(True)


#: Kind, pattern, further validation, pseudonym.
Rule = tuple[str, str, Callable[[Column, Column], Column], Callable[[str, Column, Column], Column]]
RULES: tuple[Rule, ...] = (
    ("mail", MAIL, _always, _mail),
    ("ip", IP, _valid_ip, _ip),
    ("ipv6", IPV6, _valid_ipv6, _ipv6),
    ("iban", IBAN, _valid_iban, _iban),
    ("date", DATE, _valid_date, _date),
    ("national", NATIONAL, _always, lambda key, m, d: refill(m, permute_digits(key, "national", d))),
    ("phone", PHONE, _always, _phone),
    ("card", CARD, _valid_card, _card),
)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", found_col: str = "pseudonyms") -> DataFrame:
    """Replace personal data in ``text_col`` and add ``found_col``, the number of values replaced.

    Null texts stay null with 0 values; texts without personal data stay as they are; numbers
    that fail their check (Luhn sum, byte range, calendar) are not touched. Other columns and
    repeated rows pass through unchanged, a column already named ``found_col`` is replaced.
    The same key gives the same pseudonyms in every run, so keep it secret and stable.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text, work = F.col(text_col), "personal"
    while work in map(str.lower, docs.columns):
        work += "_"

    def replaced(m: Column) -> Column:
        digits = F.regexp_replace(m, r"\D", "")
        out = None
        for _, pattern, valid, pseudonym in RULES:
            hit = m.rlike(f"^(?:{pattern})$") & valid(m, digits)
            out = F.when(hit, pseudonym(key, m, digits)) if out is None else out.when(hit, pseudonym(key, m, digits))
        return out

    none = F.array().cast("array<string>")
    cards = F.when(text.rlike(r"\d(?:[ -]?\d){12}"), _cards(text))
    accounts = F.when(text.rlike(r"[A-Z]{2}\d{2}[ A-Z0-9]{11}"), _accounts(text))
    checked = F.concat(F.coalesce(cards, none), F.coalesce(accounts, none))
    either = lambda known: F.when(F.size(known) > 0, F.concat(F.lit(rf"{ANY})|(?<!\d)(?:"), F.array_join(known, "|"), F.lit(r")(?!\d)"))).otherwise(f"{ANY})")
    pattern = bind(checked, either)
    found = F.when(text.rlike("[@0-9]"), F.regexp_extract_all(text, F.concat(F.lit("("), F.col(work)["pattern"], F.lit(")")), F.lit(1)))
    old, new = F.col(work)["old"], F.col(work)["new"]
    filled = F.transform(F.split(text, F.col(work)["pattern"]), lambda part, i: F.concat(part, F.coalesce(F.get(new, i), F.get(old, i), F.lit(""))))
    hits = F.size(F.filter(new, lambda x: x.isNotNull()))
    return (
        docs.withColumn(work, F.struct(pattern.alias("pattern")))
        .withColumn(work, F.col(work).withField("old", found))
        .withColumn(work, F.col(work).withField("new", F.transform(old, replaced)))
        .withColumns({text_col: F.when(hits > 0, F.array_join(filled, "")).otherwise(text), found_col: F.greatest(hits, F.lit(0)).cast("long")})
        .drop(work)
    )
