"""Find licence statements in documents by ordered signature rules.

Rules know the names of licences and characteristic clauses of their texts.
Texts are reduced to lower-case words joined by single spaces.  A rule's
pattern is tried only where its keyword occurs; overlapping detections are
resolved by containment first, then by priority.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents

# What every scan reports: each place where these words stand one after another.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

MIT_DISCLAIMER = (
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"
    " fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable"
)

# Licence id, a keyword that every match contains, and one way to write the name
# in lower-case words.  More particular names stand above more general ones:
# order is priority.
LICENSES = (
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: version)?(?: v)? ?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public license"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license(?: version)?(?: v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: version)?(?: v)? ?2 1"),
    ("lgpl-2.0", "library", "(?:gnu )?library general public license(?: version)?(?: 2(?: 0)?)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license"),
    ("gpl-3.0", "general", "(?:gnu )?general public license(?: version)?(?: v)? ?3(?: 0)?"),
    ("gpl-2.0", "general", "(?:gnu )?general public license(?: version)?(?: v)? ?2(?: 0)?"),
    ("gpl-1.0", "general", "(?:gnu )?general public license(?: version)?(?: v)? ?1(?: 0)?"),
    ("gpl", "general", "(?:gnu )?general public license"),
    ("gfdl", "documentation", "(?:gnu )?free documentation license(?: version)?(?: 1 [123])?"),
    ("apache-2.0", "apache", "apache(?: software)? license(?: version)?(?: v)? ?2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)? license(?: version)?(?: v)? ?1 1"),
    ("apache-1.0", "apache", "apache(?: software)? license(?: version)?(?: v)? ?1(?: 0)?"),
    ("apache", "apache", "apache(?: software)? license"),
    ("mit-0", "mit", "mit no attribution(?: license)?"),
    ("mit", "mit", "(?:the )?mit(?: x11)? license"),
    ("x11", "x11", "x11 license"),
    ("bsd-4-clause", "bsd", "bsd 4 clause(?: license)?"),
    ("bsd-4-clause", "bsd", "four clause bsd(?: license)?"),
    ("bsd-4-clause", "bsd", "4 clause bsd(?: license)?"),
    ("bsd-4-clause", "bsd", "original bsd(?: license)?"),
    ("bsd-3-clause", "bsd", "bsd 3 clause(?: license)?"),
    ("bsd-3-clause", "bsd", "three clause bsd(?: license)?"),
    ("bsd-3-clause", "bsd", "3 clause bsd(?: license)?"),
    ("bsd-3-clause", "bsd", "new bsd(?: license)?"),
    ("bsd-3-clause", "bsd", "modified bsd(?: license)?"),
    ("bsd-2-clause", "bsd", "bsd 2 clause(?: license)?"),
    ("bsd-2-clause", "bsd", "two clause bsd(?: license)?"),
    ("bsd-2-clause", "bsd", "2 clause bsd(?: license)?"),
    ("bsd-2-clause", "bsd", "simplified bsd(?: license)?"),
    ("bsd-2-clause", "bsd", "freebsd(?: license)?"),
    ("0bsd", "bsd", "(?:bsd )?zero clause bsd(?: license)?"),
    ("bsd", "bsd", "bsd(?: style)? license"),
    ("isc", "isc", "isc license"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version)?(?: v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version)?(?: v)? ?1 1"),
    ("mpl-1.0", "mozilla", "mozilla public license(?: version)?(?: v)? ?1(?: 0)?"),
    ("mpl", "mozilla", "mozilla public license"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version)?(?: v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version)?(?: v)? ?1(?: 0)?"),
    ("epl", "eclipse", "eclipse public license"),
    ("edl-1.0", "eclipse", "eclipse distribution license"),
    ("cddl-1.1", "distribution", "common development and distribution license(?: version)? 1 1"),
    ("cddl-1.0", "distribution", "common development and distribution license(?: version)?(?: 1 0)?"),
    ("cpl-1.0", "common", "common public license(?: version)?(?: 1 0)?"),
    ("ipl-1.0", "public", "ibm public license(?: version)?(?: 1 0)?"),
    ("eupl-1.2", "european", "european union public licen[cs]e(?: version)?(?: v)? ?1 2"),
    ("eupl-1.1", "european", "european union public licen[cs]e(?: version)?(?: v)? ?1 1"),
    ("eupl", "european", "european union public licen[cs]e"),
    ("cecill-b", "cecill", "cecill b(?: free software)?(?: license)?"),
    ("cecill-c", "cecill", "cecill c(?: free software)?(?: license)?"),
    ("cecill", "cecill", "cecill(?: free software)?(?: license)?"),
    ("osl-3.0", "open", "open software license(?: version)?(?: 3 0)?"),
    ("afl-3.0", "academic", "academic free license(?: version)?(?: 3 0)?"),
    ("artistic-2.0", "artistic", "artistic license(?: version)? 2(?: 0)?"),
    ("artistic-1.0", "artistic", "(?:perl )?artistic license(?: version)?(?: 1 0)?"),
    ("bsl-1.0", "boost", "boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business", "business source license(?: version)?(?: 1 1)?"),
    ("sspl-1.0", "server", "server side public license(?: version)?(?: 1)?"),
    ("elastic-2.0", "elastic", "elastic license(?: version)?(?: 2 0)?"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("libpng", "png reference", "png reference library license"),
    ("libpng", "libpng", "libpng license"),
    ("openssl", "openssl", "(?:dual )?openssl(?: ssleay)? license"),
    ("curl", "curl", "curl license"),
    ("postgresql", "postgresql", "postgresql license"),
    ("python-2.0", "python", "python software foundation license(?: agreement)?(?: version 2)?"),
    ("python-2.0", "psf", "psf license(?: agreement)?(?: version 2)?"),
    ("python-2.0", "python", "python license(?: agreement)?(?: version 2)?"),
    ("php-3.0", "php", "php license(?: version)?(?: 3 01?)?"),
    ("ruby", "ruby", "ruby(?: s)? license"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl(?: license)?(?: version 2)?"),
    ("upl-1.0", "universal", "universal permissive license(?: version)?(?: 1 0)?"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)? open source license"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("ofl-1.1", "font", "(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("vim", "vim", "vim license"),
    ("w3c", "w3c", "w3c software(?: notice)?(?: and)? license"),
    ("cc0-1.0", "cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "commons", "creative commons by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons", "creative commons by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc", "commons", "creative commons by nc(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "commons", "creative commons attribution no ?deriv(?:ative)?s?(?: [1-4] [05])?"),
    ("cc-by-nd", "commons", "creative commons by nd(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-sa", "commons", "creative commons by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", "cc by sa(?: [1-4] [05])?"),
    ("cc-by", "commons", "creative commons attribution(?: [1-4] [05])?"),
    ("cc-by", "commons", "creative commons by [1-4] [05]"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?"),
    ("odbl", "database", "open database license"),
    ("odbl", "database", "open data commons open database license"),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:into|in|to) the public domain"),
)

# Licence id, keyword, and a clause that tells the licence where its name is not
# given.  A clause that begins like one of another licence is written out to
# where they differ, so that it contains the other's match.
CLAUSES = (
    # Grants
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "persons to whom", "to permit persons to whom the software is furnished to do so subject to the following conditions"),
    ("mit-0", "hereby granted", f"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so {MIT_DISCLAIMER}"),
    ("ncsa", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction(?: including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions)?"),
    ("bsl-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("ofl-1.1", "font software", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "with or without fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "with or without fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("hpnd", "without fee", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("postgresql", "without fee", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("apache-2.0", "hereby grants", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("mpl-2.0", "hereby grants", "each contributor hereby grants you a world wide royalty free non exclusive license"),
    ("python-2.0", "hereby grants", "psf hereby grants licensee a non ?exclusive royalty free world wide license"),
    ("gpl", "verbatim copies", "you may copy and distribute verbatim copies of the program s source code as you receive it in any medium"),
    ("gpl-3.0", "verbatim copies", "you may convey verbatim copies of the program s source code as you receive it in any medium"),
    ("lgpl", "verbatim copies", "you may copy and distribute verbatim copies of the library s complete source code as you receive it in any medium"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "you want to", "you just do what the fuck you want to"),
    ("cc0-1.0", "affirmer", "waives abandons and surrenders all of affirmer s copyright and related rights"),
    # Conditions
    ("mit", "permission notice", "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software"),
    ("json", "not evil", "the software shall be used for good not evil"),
    ("bsd-2-clause", "with the distribution", "materials provided with the distribution this software is provided by"),
    ("bsd-3-clause", "with the distribution", "materials provided with the distribution(?: [3c])? neither the name of"),
    ("bsd-3-clause", "with the distribution", "materials provided with the distribution(?: [3c])? the names? of the authors? may not be used to endorse or promote products"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-1.1", "end user documentation", "the end user documentation included with the redistribution if any must include the following acknowledge?ment"),
    ("apache-2.0", "prominent notices", "you must cause any modified files to carry prominent notices stating that you changed the files"),
    ("gpl-2.0", "third parties", "to be licensed as a whole at no charge to all third parties under the terms of this license"),
    ("agpl-3.0", "interacting", "must prominently offer all users interacting with it remotely through a computer network"),
    ("zlib", "altered source", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("ms-rl", "reciprocal", "reciprocal grants for any file you distribute that contains code from the software"),
    # Disclaimers
    ("mit", "noninfringement", MIT_DISCLAIMER),
    ("bsd", "is provided by", "this software is provided by the (?:copyright holders?|authors?|regents)(?: and contributors)? as is and any express or implied warranties"),
    ("zlib", "express or implied", "this software is provided as is without any express or implied warranty in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("mpl-2.0", "covered software", "covered software is provided under this license on an as is basis without warranty of any kind"),
    ("libpng", "png reference", "the png reference library is supplied as is"),
)
CLAUSE_SCORE = 0.8

# Forms in which a licence is stated, with the keyword if it is not the name's,
# and how sure a match is.
FORMS = (
    ("spdx license identifier {id}", "spdx", 1.0),
    ("(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{name}", "under", 0.9),
    ("{name}", None, 0.7),
)

RULE = "struct<priority:int,label:string,keyword:string,pattern:string,score:double>"
# Words that every rule's match has at least one of.
GATE = (
    r"licen[sc]e|spdx|bsd|cc0|cc by|commons|cecill|wtfpl|mit no attribution|public domain"
    r"| (?:(?:this|the|font) software|redistribution|hereby grant|verbatim copies|with the distribution|prominent|affirmer|altered source|you just do|png reference)"
)


def signature_rules() -> list[tuple[int, str, str, str, float]]:
    """Every name in every form, then the clauses: priority, label, keyword,
    pattern, score."""
    rules = {}
    for form, keyword, score in FORMS:
        for label, own, name in LICENSES:
            pattern = " " + form.format(id=label.replace("-", " ").replace(".", " "), name=name) + "(?= )"
            rules.setdefault(pattern, (label, keyword or own, pattern, score))
    for label, keyword, clause in CLAUSES:
        rules[clause] = (label, keyword, f" {clause}(?= )", CLAUSE_SCORE)
    return [(i, *rule) for i, rule in enumerate(rules.values())]


def word_text(text: Column) -> Column:
    """Lower-case words, each after a space, and a space at the end."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(words: Column, pattern: Column) -> Column:
    """(start, end) in words of every match; a match starts with a space."""
    steps = F.arrays_zip(
        F.transform(F.split(words, pattern, -1), spaces).alias("gap"),
        F.transform(F.regexp_extract_all(words, pattern, F.lit(0)), spaces).alias("found"),
    )

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["found"]
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(end.isNotNull(), F.array_append(state["places"], span)).otherwise(state["places"]).alias("places"),
        )

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("places")), add)["places"]


def resolve(found: Column) -> Column:
    """Keep detections that no other contains; of two that overlap otherwise,
    the one of higher priority.

    Sorted by start with the longest first, a detection is contained if it
    ends no later than the last one kept.
    """
    order = lambda d: F.struct(d["start"].alias("start"), (-d["end"]).alias("back"), d["priority"].alias("priority"), d["label"].alias("label"), d["score"].alias("score"))

    def add(kept: Column, d: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        apart = last.isNull() | (d["start"] >= -last["back"])
        inside = d["back"] >= last["back"]
        return (
            F.when(apart, F.array_append(kept, d))
            .when(inside | (last["priority"] <= d["priority"]), kept)
            .otherwise(F.array_append(F.slice(kept, F.lit(1), F.size(kept) - 1), d))
        )

    none = F.array().cast("array<struct<start:int,back:int,priority:int,label:string,score:double>>")
    return F.aggregate(F.array_sort(F.transform(found, order)), none, add)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every document.

    Returns one row per row of ``docs``: doc_id, n_words, ``base`` (places of
    the basic phrases with their labels, by start) and ``detections`` (start
    and end in words, label, score).  A null or blank text has no words and no
    places; repeated rows each get a row; columns other than doc_id and text
    are ignored.
    """
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in signature_rules())).cast(f"array<{RULE}>")
    words = F.col("words")

    def base_places(phrase: str, label: str) -> Column:
        found = F.transform(places(words, F.lit(f" {phrase}(?= )")), lambda p: F.struct(p["start"].alias("start"), F.lit(label).alias("label")))
        none = F.array().cast("array<struct<start:int,label:string>>")
        return F.when(F.contains(words, F.lit(f" {phrase} ")), found).otherwise(none)

    def detect(rule: Column) -> Column:
        detection = lambda p: F.struct(p["start"], p["end"], rule["priority"].alias("priority"), rule["label"].alias("label"), rule["score"].alias("score"))
        return F.transform(places(words, rule["pattern"]), detection)

    chosen = F.filter(rules, lambda rule: F.contains(words, rule["keyword"]))
    found = resolve(F.flatten(F.transform(chosen, detect)))
    detections = F.transform(found, lambda d: F.struct(d["start"].alias("start"), (-d["back"]).alias("end"), d["label"].alias("label"), d["score"].alias("score")))
    none = F.array().cast("array<struct<start:int,end:int,label:string,score:double>>")
    return docs.select("doc_id", word_text(F.coalesce("text", F.lit(""))).alias("words")).select(
        "doc_id",
        (spaces(words) - 1).cast("long").alias("n_words"),
        F.array_sort(F.concat(*(base_places(*entry) for entry in BASE_PHRASES.items()))).alias("base"),
        F.when(words.rlike(GATE), detections).otherwise(none).alias("detections"),
    )


def corpus_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document names a licence, which ones, and how surely."""
    found = find_licenses(documents(spark, tables_dir))
    labels = lambda spans: F.array_distinct(F.transform(spans, lambda s: s["label"]))
    base = labels(F.col("base"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.try_element_at("base", F.lit(1))["start"].cast("long").alias("first_word"),
        F.try_element_at("base", F.lit(-1))["start"].cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, labels(F.col("detections")))), ",").alias("labels"),
        F.greatest(F.when(F.size("base") > 0, 0.7).otherwise(0.0), F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0))).alias("score"),
    )
