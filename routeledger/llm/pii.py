"""Personal data and secrets replaced by keyed surrogates of the same type and format.

All of it is DataFrame functions. Every distinct value found in the corpus gets one surrogate, drawn from a keyed
digest: letters become letters of the same script and case, digits digits, names names of the same gender. Surrogates
that meet each other or a value of the corpus are drawn again, so distinct values stay distinct and each mention of a
value gets the same surrogate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger.llm.storage import stored

MALE = "Mr|Herr|Herrn|Señor|Sr|Monsieur|Don|Sir|г-н|господин"
FEMALE = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Doña|Lady|г-жа|госпожа"
NEUTRAL = "Dr|Dra|Prof|Professor|Doctor|Doktor|Mx|доктор|профессор"
GAP = r"(?:\.[ \n\u00A0]?|[ \n\u00A0])"
TITLE = rf"(?:(?:{MALE}|{FEMALE}|{NEUTRAL}){GAP})"
#: Initials and small words that stand before or within a name.
BETWEEN = (r"(?:\p{Lu}\.[ ]?)*(?:(?:von|van|der|den|de|del|della|di|da|dos|du|la|le|los|las|zu|zur|ter|ten|bin|al|y)[ ])*")
#: One part of a name, as Jones, McDonald or O'Brien; compound names have several.
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}++"
TITLED = rf"{TITLE}+{BETWEEN}{NAME}"
FULL_NAME = rf"(?<![\p{{L}}\p{{N}}._%+-]){TITLED}(?:(?:-|[ ]{BETWEEN})(?!{TITLE}){NAME}){{0,4}}"
#: Common given names that are no other words. With a capitalised word after them they are a name also without a title.
MEN = ("Adam|Ahmed|Alexander|Andreas|Andrew|Anthony|Antonio|Carlos|Charles|Christopher|Daniel|David|Edward|Eric|Fernando|"
       "George|Hans|Henry|Ivan|James|Javier|John|Jonathan|Joseph|José|Juan|Jürgen|Kevin|Klaus|Luis|Manuel|Martin|Matthew|"
       "Michael|Miguel|Mohammed|Nicholas|Patrick|Paul|Pedro|Peter|Philip|Pierre|Richard|Robert|Stefan|Stephen|Thomas|"
       "Timothy|William|Александр|Алексей|Андрей|Владимир|Дмитрий|Иван|Михаил|Николай|Сергей|Юрий")
WOMEN = ("Alice|Amanda|Ana|Andrea|Angela|Anna|Barbara|Carmen|Catherine|Charlotte|Christine|Claudia|Elena|Elizabeth|Emily|"
         "Emma|Fatima|Hannah|Helen|Isabel|Jennifer|Jessica|Julia|Karen|Katharina|Laura|Linda|Lisa|Lucía|Margaret|Maria|"
         "María|Marie|Mary|Michelle|Monika|Nancy|Nicole|Olivia|Patricia|Rachel|Rebecca|Sabine|Sandra|Sarah|Sophie|Susan|"
         "Ursula|Анна|Екатерина|Елена|Ирина|Мария|Наталья|Ольга|Светлана|Татьяна|Юлия")
UNTITLED = (rf"(?<![\p{{L}}\p{{N}}._%+@-])(?=\p{{Lu}})(?:{MEN}|{WOMEN})(?![\p{{L}}\p{{N}}])"
            rf"(?:(?:-|[ ]{BETWEEN})(?!{TITLE}){NAME}){{1,3}}")
NAMES = f"(?:{FULL_NAME})|(?:{UNTITLED})"
KINDS = [
    ("email", r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"),
    ("iban", r"[A-Z]{2}\d{2}[ ]?[A-Z0-9]{4}(?:[ ]?\d{4}){2,6}(?:[ ]?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])"),
    ("access", r"AKIA[A-Z0-9]{14,}(?![\p{L}\p{N}])"),
    ("address6", r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\p{L}\p{N}:])"),
    ("social", r"\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}]|-\d)"),
    ("secret", r"(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\p{N}])"),
    ("address", r"\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"),
    ("phone", r"(?=[+(\d])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
              # any grouping after a country code, or after an area code that starts with 0 and is no date
              r"|\+[1-9](?:[ ./-]?[ ]?\(?\d\)?){6,14}(?!\d)"
              r"|(?!\d\d[./-]\d\d[./-]\d{4})(?:\(0\d{1,4}\)[ ]?|0\d{1,4}[ ./-])\d(?:[ ./-]?\d){5,10}(?![ -]?\d)"
              r"|(?:8[ -]?)?\(\d{3,5}\)[ ]?\d{1,3}(?:[ -]?\d\d){2}(?!\d)"),
    ("card", r"\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])"),
    # what is assigned to a sensitive name; the last kind, as only its surroundings tell it
    ("credential", r"(?=[A-Za-z0-9+/_.=-]{12})(?<=[:=\"' ])(?<=(?i:password|passwd|secret|token|api_?key)[\"']{0,1}[ ]{0,3}[:=][ ]{0,3}"
                   r"[\"']{0,1})[A-Za-z0-9+/_.=-]{11,}[A-Za-z0-9+/_=-]"),
]
#: A value starts where no letter, digit or part of an address goes before it.
START = r"(?<![\p{L}\p{N}._%+-])"
VALUE = "(?:" + "|".join(f"(?:{pattern})" for _, pattern in KINDS) + ")"
#: Places that may be replaced: values, names after a title, and all words that may repeat such a name.
PLACES = rf"{START}(?:{VALUE}|{TITLED}(?![\p{{L}}\p{{N}}._%+-]*@))|(?<![\p{{L}}\p{{N}}]){NAME}"

ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"]
LATIN = (["Al", "Ber", "Cor", "Dan", "El", "Fer", "Gal", "Har", "Is", "Jor", "Kal", "Lor", "Mar", "Nor", "Os", "Per"],
         ["ab", "en", "id", "or", "ul", "im", "ar", "et", "ov", "is", "an", "el", "od", "ur", "in", "as"])
CYRILLIC = (["Ал", "Бор", "Вал", "Гор", "Дан", "Ев", "Зах", "Иг", "Кор", "Лав", "Мар", "Ник", "Ол", "Пав", "Рад", "Сав"],
            ["ан", "ев", "ид", "ор", "ул", "им", "ар", "ет", "ов", "ис", "ен", "ел", "од", "ур", "ин", "ас"])


#: A format that has no free value after so many tries is used up, and its surrogates get one more digit per try.
TRIES_IN_FORMAT = 8


def _drawn(seed: Column, place: Column, size) -> Column:
    """A number below ``size`` from the hexadecimal digest ``seed``, which repeats after 60 places."""
    return F.conv(F.substring(seed, (place % 60) * 2 + 1, F.lit(4)), 16, 10).cast("int") % size


def _same_format(value: Column, seed: Column, alphabets: list[str]) -> Column:
    """Each character replaced by one of its own alphabet; others stay."""
    def other(letter: Column, place: Column) -> Column:
        choice = letter
        for alphabet in alphabets:
            choice = F.when(F.lit(alphabet).contains(letter), F.substring(
                F.lit(alphabet), _drawn(seed, place, len(alphabet)) + 1, F.lit(1))).otherwise(choice)
        return F.when(letter.rlike(r"[\p{L}\p{N}]"), choice).otherwise(letter)
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _picked(options: list[str], seed: Column, place: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), _drawn(seed, place, len(options)) + 1)


def _name(value: Column, gender: Column, seed: Column) -> Column:
    """A name of the value's script; the ending follows the gender of a given name and that of a Cyrillic surname.

    Each earlier try adds a syllable, so there are names for any number of values.
    """
    def made(parts: tuple[list[str], list[str]], male: str, female: str) -> Column:
        stem = F.concat(_picked(parts[0], seed, F.lit(0)), *(_picked(parts[1], seed, F.lit(k)) for k in (2, 4, 6)), F.array_join(
            F.transform(F.array_repeat(F.lit(0), F.col("tries")), lambda _, k: _picked(parts[1], seed, k * 2 + 8)), ""))
        return F.concat(stem, F.when(gender == "f", female).when(gender == "m", male).otherwise(""))
    return F.when(value.rlike(r"\p{IsCyrillic}"), made(CYRILLIC, "", "а")).otherwise(made(LATIN, "o", "a"))


def _surrogate(key: str) -> Column:
    """Surrogate of (kind, gender, value) at a number of earlier tries."""
    kind, value = F.col("kind"), F.col("value")
    seed = F.sha2(F.concat_ws("\u0001", F.lit(key), "kind", "value", "tries"), 512)
    plain = _same_format(value, seed, ALPHABETS)
    at = F.instr(value, "@")
    local = F.concat(F.repeat(F.lit("a"), F.col("tries")), F.substring(value, F.lit(1), at))
    email = F.concat(_same_format(local, seed, ALPHABETS),
                     F.regexp_replace(_same_format(F.substring(value, at + 1, F.length(value)),
                                                   F.reverse(seed), ALPHABETS), r"[^.]+$", "example"))
    octets = F.concat_ws(".", F.lit("10"), *(_drawn(seed, F.lit(k), 256).cast("string") for k in (0, 2, 4)))
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)
    phone = F.concat(country, _same_format(F.substring(value, F.length(country) + 1, F.length(value)), seed, ALPHABETS))
    # a card number passes the check digit test if and only if the original does
    valid = F.call_function("luhn_check", F.regexp_replace(value, r"\D", ""))
    head = F.substring(plain, F.lit(1), F.length(value) - 1)
    card = F.concat(head, F.filter(F.split(F.lit("0123456789"), ""), lambda last: F.call_function("luhn_check", 
        F.concat(F.regexp_replace(head, r"\D", ""), last)) == valid)[0])
    hexadecimal = _same_format(value, seed, ["0123456789", "abcdef", "ABCDEF"])
    # the country of an account and the kind of an access key stay
    fixed = F.when(kind == "iban", 2).when(kind == "access", 4).otherwise(0)
    headed = F.concat(F.substring(value, F.lit(1), fixed), F.substring(plain, fixed + 1, F.length(value)))
    formatted = (F.when(kind == "address", octets).when(kind == "phone", phone).when(kind == "card", card)
                 .when(kind.isin("secret", "address6"), hexadecimal)
                 .when(kind.isin("iban", "access", "social", "credential"), headed))
    longer = F.array_join(F.transform(F.array_repeat(F.lit(0), F.col("tries") - TRIES_IN_FORMAT),
                                      lambda _, k: _drawn(F.reverse(seed), k * 2, 10).cast("string")), "")
    return F.when(kind == "email", email).otherwise(
        F.coalesce(F.concat(formatted, longer), _name(value, F.col("gender"), seed)))


def _value_entries(mention: Column) -> Column:
    """The entry of a value that is no name: the mention, its kind, gender and value, and its rank."""
    kind = F.lit(KINDS[-1][0])
    for name, pattern in reversed(KINDS[:-1]):
        kind = F.when(mention.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return F.array(_entry(mention, kind, F.lit(""), mention, 0))


def _entry(mention: Column, kind: Column, gender: Column, value: Column, rank: int) -> Column:
    return F.struct(mention.alias("mention"), kind.alias("kind"), gender.alias("gender"), value.alias("value"),
                    F.lit(rank).alias("rank"))


def _name_entries(full: Column) -> Column:
    """Entries of a full name: its first part with the title, if there is one, and each part alone.

    The last word is the surname. A part that is both in one text counts as a surname where it stands alone.
    """
    def titled(titles: str) -> Column:
        return full.rlike(rf"^(?:(?:{NEUTRAL}){GAP})*(?:{titles}){GAP}")
    def known(names: str) -> Column:
        return full.rlike(rf"^(?:{names})(?!\p{{L}})")
    gender = F.when(titled(FEMALE) | known(WOMEN), "f").when(titled(MALE) | known(MEN), "m").otherwise("")
    name = F.regexp_replace(full, rf"^{TITLE}+(?={BETWEEN}{NAME})", "")
    last = F.regexp_extract(name, r"[^ ]+$", 0)
    before = F.substring(name, F.lit(1), F.length(name) - F.length(last))

    def surname(part: Column, mention: Column, rank: int) -> Column:
        ending = F.when(part.rlike(r"\p{IsCyrillic}"), F.when(part.rlike("[ая]$"), "f").otherwise("m")).otherwise("")
        return _entry(mention, F.lit("surname"), ending, part, rank)
    givens, surnames = (F.regexp_extract_all(part, F.lit(NAME), F.lit(0)) for part in (before, last))
    head = F.regexp_extract(full, f"^{TITLED}", 0)
    return F.concat(
        F.array(F.when(F.size(givens) > 0, _entry(head, F.lit("given"), gender, F.get(givens, F.lit(0)), 0))
                .otherwise(surname(F.get(surnames, F.lit(0)), head, 0))),
        F.transform(surnames, lambda part: surname(part, part, 1)),
        F.transform(givens, lambda part: _entry(part, F.lit("given"), gender, part, 2)))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """Distinct surrogates of distinct (kind, gender, value) rows, none of which is itself a value of the corpus."""
    named = stored(values.withColumn("tries", F.lit(0)).withColumn("surrogate", _surrogate(key)), "surrogates")
    while True:
        order = Window.partitionBy("surrogate").orderBy("tries", "kind", "gender", "value")
        real = named.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
        checked = (named.withColumn("place", F.row_number().over(order)).join(real, "surrogate", "left")
                   .withColumn("again", (F.col("place") > 1) | F.coalesce("real", F.lit(False))))
        if not checked.where("again").limit(1).count():
            return named.drop("tries")
        tried = checked.select("kind", "gender", "value", (F.col("tries") + F.col("again").cast("int")).alias("tries"))
        named = stored(tried.withColumn("surrogate", _surrogate(key)), "surrogates")


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data and secrets in ``text`` replaced, and ``n_replaced``, the number of places.

    Found are e-mail and network addresses, phone, card, account and social security numbers, access keys, hexadecimal
    secrets, values assigned to passwords and the like, names after a title or with a common given name, and all other
    mentions of the parts of such a name in the same text. Initials stay. A given name has one gender in the whole corpus,
    that of most of its mentions. The same ``key`` and corpus give the same surrogates. All rows and columns are kept; a column named ``n_replaced`` is replaced. Null and
    empty texts stay as they are.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    # most texts hold no digit, @ or title, which is quicker to see than that no pattern matches
    possible = F.col("text").rlike(rf"[0-9@=]|[dtnyDTNY][\"']?[ ]*:|{UNTITLED}")
    for title in f"{MALE}|{FEMALE}|{NEUTRAL}".split("|"):
        possible = possible | F.col("text").contains(title)
    has = F.coalesce(possible & F.col("text").rlike(f"{START}{VALUE}|{NAMES}"), F.lit(False))
    holding = stored(rows.where(has).withColumn("digest", F.sha2("text", 256)), "holding")
    def found(pattern: str) -> Column:
        return F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))).alias("found")
    entries = [holding.select("digest", found(pattern)).distinct().select("digest", F.inline(described(F.col("found"))))
               for pattern, described in ((START + VALUE, _value_entries), (NAMES, _name_entries))]
    described = stored(entries[0].unionAll(entries[1]), "mentions")
    women, men = (F.count_if(F.col("gender") == gender) for gender in "fm")
    values = described.groupBy("kind", "value").agg(F.when(women > men, "f").when(men > 0, "m").otherwise("").alias("gender"))
    named = surrogates(values, key).drop("gender")
    # a mention ends with its value, after a title if it has one
    replaced = described.join(named, ["kind", "value"]).groupBy("digest", "mention").agg(F.min(F.struct(
        "rank", F.concat(F.substring("mention", F.lit(1), F.length("mention") - F.length("value")), "surrogate").alias(
            "placed"))).alias("best"))
    # a group holds the distinct mentions of one text
    tables = replaced.groupBy("digest").agg(F.map_from_entries(F.collect_list(
        F.struct("mention", "best.placed"))).alias("table"))
    changed = holding.join(tables, "digest").withColumn("places", F.regexp_extract_all("text", F.lit(PLACES), F.lit(0)))
    changed = changed.withColumn("placed", F.transform("places", lambda m: F.element_at("table", m)))
    texts = F.array_join(F.zip_with(
        F.split("text", PLACES, -1), F.concat(F.zip_with("placed", "places", lambda new, old: F.coalesce(new, old)), F.array(F.lit(""))),
        lambda kept, placed: F.concat(kept, placed)), "")
    parts = [changed.select("row", texts.alias("text"), F.size(F.array_compact("placed")).alias("n")),
             rows.where(~has).select("row", "text", F.lit(0).alias("n"))]
    return parts[0].unionAll(parts[1]).select(
        *(F.col("text") if name == "text" else F.col("row")[name].alias(name)
          for name in documents.columns if name != "n_replaced"), F.col("n").alias("n_replaced"))
