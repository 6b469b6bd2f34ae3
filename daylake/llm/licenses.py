"""Find licenses and rights notices in texts, with built-in Spark functions only.

A text becomes lower-case words between single blanks. Most texts hold none of a few root words and
are done. On the others, each signature rule whose keyword occurs is matched as a
regular expression over numbered words, so a match says where it stands. Overlapping detections are
resolved by priority: one that lies within another of the same or a higher priority is dropped.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.blocks import read_table

#: Phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licenses by label: a keyword that every mention holds, and a pattern of the words that name it.
#: `@` stands for the word "license", spelt either way; `#` for "version" or "v", which may be missing.
LICENSES = {
    "agpl-3.0": ("affero", "(?:gnu )?affero general public@?# 3(?: 0)?"),
    "agpl-1.0": ("affero", "(?:gnu )?affero general public@?# 1(?: 0)?"),
    "agpl": ("affero", "(?:gnu )?affero general public@?"),
    "lgpl-2.0": ("gnu", "gnu library general public@?(?:# 2(?: 0)?)?"),
    "lgpl-2.1": ("gnu", "gnu lesser general public@?# 2 1"),
    "lgpl-3.0": ("gnu", "gnu lesser general public@?# 3(?: 0)?"),
    "lgpl": ("lesser", "(?:gnu )?lesser general public@?"),
    "gpl-1.0": ("gnu", "gnu (?:general public|gpl)@?# 1(?: 0)?"),
    "gpl-2.0": ("gnu", "gnu (?:general public|gpl)@?# 2(?: 0)?"),
    "gpl-3.0": ("gnu", "gnu (?:general public|gpl)@?# 3(?: 0)?"),
    "gfdl-1.1": ("gnu", "gnu free documentation@?# 1 1"),
    "gfdl-1.2": ("gnu", "gnu free documentation@?# 1 2"),
    "gfdl-1.3": ("gnu", "gnu free documentation@?# 1 3"),
    "gfdl": ("gnu", "gnu free documentation@?"),
    "apache-1.0": ("apache", "apache(?: software)?@?# 1 0"),
    "apache-1.1": ("apache", "apache(?: software)?@?# 1 1"),
    "apache-2.0": ("apache", "apache(?: software)?@?# 2(?: 0)?"),
    "mit": ("mit li", "mit@"),
    "mit-0": ("mit no attribution", "mit no attribution@"),
    "x11": ("x11", "x11@"),
    "expat": ("expat", "expat@"),
    "isc": ("isc li", "isc@"),
    "bsd-0-clause": ("bsd", "(?:zero|0) clause bsd@?"),
    "bsd-2-clause": ("bsd", "(?:(?:2|two) clause|simplified|freebsd) bsd@?"),
    "bsd-3-clause": ("bsd", "(?:(?:3|three) clause|new|modified|revised) bsd@?"),
    "bsd-4-clause": ("bsd", "(?:(?:4|four) clause|original|old) bsd@?"),
    "bsd": ("bsd", "bsd(?: style)?@"),
    "mpl-1.0": ("mozilla", "mozilla public@?# 1 0"),
    "mpl-1.1": ("mozilla", "mozilla public@?# 1 1"),
    "mpl-2.0": ("mozilla", "mozilla public@?# 2(?: 0)?"),
    "mpl": ("mozilla", "mozilla public@"),
    "epl-1.0": ("eclipse", "eclipse public@?# 1(?: 0)?"),
    "epl-2.0": ("eclipse", "eclipse public@?# 2(?: 0)?"),
    "epl": ("eclipse", "eclipse public@"),
    "edl-1.0": ("eclipse", "eclipse distribution@(?:# 1(?: 0)?)?"),
    "cddl-1.0": ("cddl", "cddl@(?:# 1(?: 0)?)?|common development and distribution@(?:# 1(?: 0)?)?"),
    "cddl-1.1": ("development", "common development and distribution@# 1 1"),
    "cpl-1.0": ("common", "common public@?(?:# 1(?: 0)?)?"),
    "ipl-1.0": ("ibm", "ibm public@?(?:# 1(?: 0)?)?"),
    "eupl-1.1": ("european", "european union public@?# 1 1"),
    "eupl-1.2": ("european", "european union public@?# 1 2"),
    "eupl": ("european", "european union public@"),
    "osl-3.0": ("open", "open software@(?:# 3(?: 0)?)?"),
    "afl-3.0": ("academic", "academic free@(?:# 3(?: 0)?)?"),
    "artistic-1.0": ("artistic", "artistic@# 1(?: 0)?"),
    "artistic-2.0": ("artistic", "artistic@# 2(?: 0)?"),
    "artistic": ("artistic", "artistic@"),
    "boost-1.0": ("boost software", "boost software@(?:# 1(?: 0)?)?"),
    "zlib": ("zlib", "zlib(?: libpng)?@"),
    "libpng": ("libpng", "libpng@"),
    "openssl": ("openssl", "openssl@"),
    "python-2.0": ("python", "python(?: software foundation)?@(?:# 2(?: 0)?)?"),
    "php-3.01": ("php", "php@(?:# 3 01)?"),
    "ruby": ("ruby", "ruby@"),
    "perl": ("perl", "same terms as perl(?: itself)?"),
    "postgresql": ("postgresql", "postgresql@"),
    "unicode": ("unicode", "unicode@(?: agreement)?"),
    "w3c": ("w3c", "w3c(?: software)?(?: notice and)?@"),
    "wtfpl": ("wtfpl", "wtfpl@"),
    "unlicense": ("unlicense", "(?:the )?unlicense"),
    "beerware": ("beer", "beer ?ware@"),
    "ms-pl": ("microsoft", "microsoft public@?"),
    "ms-rl": ("microsoft", "microsoft reciprocal@"),
    "sspl-1.0": ("server side", "server side public@?(?:# 1(?: 0)?)?"),
    "busl-1.1": ("business source", "business source@(?:# 1 1)?"),
    "elastic-2.0": ("elastic", "elastic@(?:# 2(?: 0)?)?"),
    "ofl-1.1": ("sil open", "sil open font@(?:# 1 1)?"),
    "odbl-1.0": ("database", "(?:odc )?open database@(?:# 1(?: 0)?)?"),
    "odc-by-1.0": ("commons", "open data commons attribution@?(?:# 1(?: 0)?)?"),
    "pddl-1.0": ("dedication", "public domain dedication and@"),
    "ogl-3.0": ("government", "open government@(?:# 3(?: 0)?)?"),
    "cecill-2.1": ("cecill", "cecill@(?:# 2 1)?"),
    "mulan-2.0": ("mulan", "mulan(?: permissive software| psl)@(?:# 2)?"),
    "openrail": ("openrail", "(?:bigscience )?openrail(?: m)?@"),
    "llama": ("llama", "llama(?: [0-9]+)* community@"),
    "gemma": ("gemma", "gemma terms of use"),
    "cc0-1.0": ("cc0", "cc0(?: 1 0)?(?: universal)?"),
    "public-domain": ("domain", "(?:in|into|to) the public domain"),
}

#: Versions of the Creative Commons licenses, and what each kind is called in full.
CREATIVE_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
CREATIVE_KINDS = {
    "by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}

#: Notices that name no license: label, keyword, pattern and how surely they limit the use of a text.
NOTICES = [
    ("reserved", "reserved", "(?:all|some|no) rights(?: are)? reserved", 0.6),
    ("reserved", "rechte", "alle rechte vorbehalten", 0.6),
    ("reserved", "droits", "tous droits réservés", 0.6),
    ("reserved", "derechos", "todos los derechos reservados", 0.6),
    ("copyright", "copyright", "copyright(?: c)?(?: [0-9]{4})+", 0.5),
    ("no-copying", "permission", "(?:may not|must not|not to) be (?:copied|reproduced|republished|redistributed)(?: [^ ]+){0,12} without(?: [^ ]+){0,4} permission", 0.9),
    ("no-commercial-use", "commercial", "(?:not for|no|not be used for) commercial (?:use|purposes?)", 0.7),
    ("warranty", "as is without", "provided as is without warrant(?:y|ies)", 0.4),
    ("permissive-grant", "granted", "permission is hereby granted free of charge", 0.9),
    ("permissive-grant", "redistribution", "redistribution and use in source and binary forms", 0.9),
]

_GRANT = ("(?:licen[cs]ed|released|distributed|available|published|provided|covered) (?:under|by)(?: the)?(?: terms)?(?: and conditions)?(?: of)?(?: the| a| an)? ")

#: Words that begin like these stand in whatever a rule matches, so one search sets most texts aside.
ROOTS = ("licen", "unlicen", "public", "copyright", "reserv", "vorbehalten", "réserv", "permission", "commercial", "warrant",
         "redistribution", "spdx", "cc", "commons", "gnu", "apache", "bsd", "affero", "gemma", "perl")


def signature_rules() -> list[tuple[str, str, str, int, float]]:
    """Label, keyword (a word), pattern, priority (1 first) and score of each rule.

    Each license is looked for as an identifier tag, in a grant ("licensed under ...") and by name.
    """
    names = {label: (keyword, pattern.replace("@", "(?: licen[cs]e)").replace("# ", "(?: version| v)? v?")) for label, (keyword, pattern) in LICENSES.items()}
    named = [(label, *rule) for label, rule in names.items()]
    for kind, title in CREATIVE_KINDS.items():
        for keyword, name in (("cc", f"cc {kind.replace('-', ' ')}"), ("commons", f"creative commons {title}")):
            named.append((f"cc-{kind}", keyword, f"{name}(?: licen[cs]e)?"))
            named += [(f"cc-{kind}-{version}", keyword, f"{name}(?: licen[cs]e)?(?: version| v)? v?{version.replace('.', ' ')}(?: international| unported| generic)?")
                      for version in CREATIVE_VERSIONS]
    rules = []
    for label, keyword, pattern in named:
        tag = label.replace("-", " ").replace(".", " ")
        rules += [(label, "spdx", f"spdx license identifier {tag}", 1, 1.0),
                  (label, keyword, f"{_GRANT}(?:{pattern})", 1, 1.0),
                  (label, keyword, pattern, 2, 0.8)]
    return rules + [(label, keyword, pattern, 3, score) for label, keyword, pattern, score in NOTICES]


def words_of(text: Column) -> Column:
    """The lower-case words of a text, each with a blank before it; null and wordless texts give an empty text."""
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit("")))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.rtrim(spaced)


def _count(words: Column) -> Column:
    return (F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))).cast("long")


def _places(phrase: str) -> Column:
    """Number of places where a phrase stands, and the first and last of them, as numbers of words."""
    pieces = F.split("words", f" {phrase}(?= |$)", -1)
    first = _count(F.element_at(pieces, 1))
    last = F.col("n_words") - _count(F.element_at(pieces, -1)) - len(phrase.split())
    found = F.struct((F.size(pieces) - 1).cast("long").alias("n"), first.alias("first"), last.alias("last"), F.lit(PHRASES[phrase]).alias("label"))
    return F.when(F.contains("words", F.lit(f" {phrase}")), found)


def _once(value: Column, use) -> Column:
    """`use(value)`, with the value computed once although inner functions read it many times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _detections(keywords: Column, numbered_words: Column) -> Column:
    """Where each rule matches: word numbers, priority, label and score, in order of place, longer ones first."""
    numbered = lambda pattern: pattern.replace(" ", "#[0-9]+ ").replace("[^#[0-9]+ ]", "[^ #]")
    table = [dict(label=label, keyword=keyword, pattern=f" (?:{numbered(pattern)})#[0-9]+(?= |$)", priority=priority, score=score)
             for label, keyword, pattern, priority, score in signature_rules()]
    rules = F.from_json(F.lit(json.dumps(table)), "array<struct<label:string,keyword:string,pattern:string,priority:int,score:double>>")
    due = F.filter(rules, lambda rule: F.array_contains(keywords, rule["keyword"]))

    def matches(rule: Column) -> Column:
        return F.transform(F.regexp_extract_all(numbered_words, rule["pattern"], F.lit(0)), lambda found: F.struct(
            F.regexp_extract(found, "#([0-9]+)", 1).cast("int").alias("start"), (-F.regexp_extract(found, "#([0-9]+)$", 1).cast("int")).alias("end"),
            rule["priority"].alias("priority"), rule["label"].alias("label"), rule["score"].alias("score")))

    return F.sort_array(F.flatten(F.transform(due, matches)))


def _resolved(detections: Column) -> Column:
    """Labels and the highest score of the detections that don't lie within one of the same or a higher priority.

    They come in order of place, so it is enough to know how far those of each priority reach.
    """
    start = F.struct(F.array(*[F.lit(-1)] * 3).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def step(state: Column, found: Column) -> Column:
        within = F.array_max(F.slice(state["reach"], 1, found["priority"])) >= -found["end"]
        reach = F.transform(state["reach"], lambda far, i: F.when(i + 1 == found["priority"], F.greatest(far, -found["end"])).otherwise(far))
        return F.when(within, state).otherwise(F.struct(
            reach.alias("reach"), F.array_union(state["labels"], F.array(found["label"])).alias("labels"), F.greatest(state["score"], found["score"]).alias("score")))

    return F.aggregate(detections, start, step, lambda state: F.struct(state["labels"], state["score"]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses and rights notices of each text.

    `docs` has `doc_id` and `text`; other columns are ignored and repeated rows are kept. A null text
    counts as empty and has no words. Returns `n_words`; the number of places of the fixed phrases (`n_base`)
    with the numbers of the `first_word` and `last_word` that begin one, and their labels (`base_labels`);
    all `labels`, sorted; and a `score` of how surely the text is under a license or notice.
    """
    words = docs.select("doc_id", words_of(F.col("text")).alias("words")).withColumn("n_words", _count(F.col("words")))
    found = words.withColumn("base", F.array_compact(F.array(*map(_places, PHRASES)))).withColumn("base", F.filter("base", lambda b: b["n"] > 0))
    numbers = F.array_join(F.transform(F.split("words", " "), lambda word, i: F.when(i > 0, F.concat(word, F.lit("#"), i - 1)).otherwise("")), " ")
    keywords = F.filter(F.split(F.lit(",".join(sorted({rule[1] for rule in signature_rules()}))), ","),
                        lambda keyword: F.contains("words", F.concat(F.lit(" "), keyword)))
    marks = _once(keywords, lambda held: F.when(F.size(held) > 0, _once(numbers, lambda numbered: _resolved(_detections(held, numbered)))))
    found = found.withColumn("marks", F.when(F.col("words").rlike(f" (?:{'|'.join(ROOTS)})"), marks))
    base = F.array_sort(F.array_distinct("base.label"))
    return found.select(
        "doc_id", "n_words", F.aggregate("base.n", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
        F.array_min("base.first").alias("first_word"), F.array_max("base.last").alias("last_word"), base.alias("base_labels"),
        F.array_sort(F.array_union("base.label", F.coalesce("marks.labels", F.array().cast("array<string>")))).alias("labels"),
        F.greatest(F.when(F.size("base") > 0, 0.6).otherwise(0.0), F.coalesce("marks.score", F.lit(0.0))).alias("score"))


def scanned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses and rights notices of every document."""
    found = scan_licenses(read_table(spark, sf_dir, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})
