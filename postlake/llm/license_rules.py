"""Signature rules for license detection.

Patterns match on word boundaries against normalized text (lowercase words joined by single spaces),
so "Apache-2.0" becomes ``apache 2 0``. A rule's keyword must appear in every match of its pattern.
Labels use SPDX identifiers where available.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Rule priorities, also used as the confidence (in percent) that a text is under the license.
IDENTIFIER = 100
DENIAL = 95
WORDING = 90
VERSIONED = 75
NAME = 60
HINT = 25


class Signature(NamedTuple):
    """A license detection rule. Unlabeled rules report no license and only suppress others."""

    label: str | None
    keyword: str
    pattern: str
    priority: int


_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v ?)?"
_OR_LATER = "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"

# Unversioned names of the three most common license families.
FAMILY_NAMES = (
    Signature("mit", "mit", "mit license", NAME),
    Signature("apache", "apache", "apache license", NAME),
    Signature("gpl", "general", "general public license", NAME),
)

# Phrases taken from license texts and notices.
_LICENSE_PHRASES = (
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software",
    ),
    (
        "afl-3.0",
        "academic",
        "this academic free license the license applies to any original work",
    ),
    ("agpl", "gnu", "gnu org licenses agpl"),
    (
        "agpl-3.0",
        "remotely",
        "offer all users interacting with it remotely through a computer network",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("apache-2.0", "apache", "(?:www )?apache org licenses license 2 0"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("artistic-1.0", "semblance", "maintains some semblance of artistic control"),
    (
        "artistic-2.0",
        "package",
        "establishes the terms under which a given free software package may be copied",
    ),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    (
        "blessing",
        "forgiveness",
        "may you find forgiveness for yourself and forgive others",
    ),
    (
        "blueoak-1.0.0",
        "permission",
        "gives everyone as much permission to work with this software as possible",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (?:[^ ]+ ){1,16}may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software",
    ),
    ("busl-1.1", "production", "make non production use of the licensed work"),
    ("cal-1.0", "autonomy", "the cryptographic autonomy license version 1 0"),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("cddl-1.0", "opensolaris", "(?:www )?opensolaris org os licensing"),
    ("cecill", "cecill", "governed by the cecill (?:[bc] )?license under french law"),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    ("curl", "curl", "curl (?:haxx )?se docs copyright html"),
    (
        "elastic-2.0",
        "hosted",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    ("epl-1.0", "eclipse", "(?:www )?eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "(?:www )?eclipse org legal epl (?:2 0|v20)"),
    ("eupl", "eupl", "by the european commission subsequent versions of the eupl"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument",
    ),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy (?:distribute and modify|and or distribute) it",
    ),
    (
        "gcc-exception",
        "runtime",
        "permissions described in the gcc runtime library exception",
    ),
    ("gfdl", "invariant", "with (?:no|the) invariant sections"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    (
        "gpl",
        "verbatim",
        "everyone is permitted to copy and distribute verbatim copies of this license document",
    ),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    (
        "hpnd",
        "documentation",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "isc",
        "distribute",
        "distribute this software for any purpose with or without fee is hereby granted provided",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "ntp",
        "documentation",
        "and its documentation for any purpose with or without fee",
    ),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "reserved", "with reserved font names?"),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    ("ogl-uk", "sector", "contains public sector information licensed under"),
    (
        "openssl",
        "openssl",
        "software developed by the openssl project for use in the openssl toolkit",
    ),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("php-3.01", "php", "this product includes php software freely available from"),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "project-gutenberg",
        "gutenberg",
        "under the terms of the project gutenberg license",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|use|reproduction) (?:[^ ]+ ){0,8}is strictly prohibited",
    ),
    ("proprietary", "sold", "(?:software|product|application) is licensed not sold"),
    (
        "psf-2.0",
        "python",
        "this license agreement is between the python software foundation",
    ),
    (
        "sspl-1.0",
        "parties",
        "or a modified version available to third parties as a service",
    ),
    ("tcl", "royalty", "no written agreement license or royalty fee is required"),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "us-government-work",
        "government",
        "work of the (?:united states|u s) (?:federal )?government",
    ),
    (
        "w3c",
        "w3",
        "w3 org consortium legal (?:[0-9]+ )?copyright (?:software|documents)",
    ),
    ("wtfpl", "want", "do what the [^ ]+ you want to public license"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# Versioned licenses as (label, keyword, name pattern, versions). Each also generates a rule for
# the unversioned name.
_VERSIONED_NAMES = (
    ("afl", "academic", f"academic free {_LICENSE}", "1.2 2.0 2.1 3.0"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}", "1.0 1.1 2.0"),
    ("apsl", "apple", f"apple public source {_LICENSE}", "1.2 2.0"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}", "1.0 2.0"),
    ("bsl", "boost", f"boost software {_LICENSE}", "1.0"),
    ("busl", "business", f"business source {_LICENSE}", "1.1"),
    (
        "cddl",
        "distribution",
        f"common development and distribution {_LICENSE}",
        "1.0 1.1",
    ),
    (
        "cdla-permissive",
        "permissive",
        "community data license agreement permissive",
        "1.0 2.0",
    ),
    ("cdla-sharing", "sharing", "community data license agreement sharing", "1.0"),
    ("cecill", "cecill", f"(?:licence cecill|cecill {_LICENSE})", "1.1 2.0 2.1"),
    ("cern-ohl", "cern", f"cern open hardware {_LICENSE}", "1.1 1.2 2.0"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}", "1.0"),
    ("cpl", "common", f"common public {_LICENSE}", "1.0"),
    ("ecl", "educational", f"educational community {_LICENSE}", "1.0 2.0"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}", "1.0 2.0"),
    ("elastic", "elastic", f"elastic {_LICENSE}", "2.0"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}", "1.0 2.0"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}", "1.1"),
    ("etalab", "ouverte", "licence ouverte(?: open licence)?", "1.0 2.0"),
    ("eupl", "european", f"european union public {_LICENSE}", "1.0 1.1 1.2"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}", "2.1 3.0"),
    ("ipl", "ibm", f"ibm public {_LICENSE}", "1.0"),
    ("lal", "art", f"(?:free art {_LICENSE}|licence art libre)", "1.2 1.3"),
    ("lpl", "lucent", f"lucent public {_LICENSE}", "1.0 1.02"),
    ("lppl", "latex", f"latex project public {_LICENSE}", "1.2 1.3a 1.3c"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}", "1.0 1.1 2.0"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})", "1.0 2.0"),
    ("nasa", "nasa", "nasa open source agreement", "1.3"),
    ("npl", "netscape", f"netscape public {_LICENSE}", "1.0 1.1"),
    ("odbl", "database", f"open database {_LICENSE}(?: odbl)?", "1.0"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}", "1.0"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}", "1.0 1.1"),
    ("ogl-uk", "government", f"open government {_LICENSE}", "1.0 2.0 3.0"),
    ("oldap", "openldap", f"openldap public {_LICENSE}", "2.7 2.8"),
    ("osl", "software", f"open software {_LICENSE}", "1.0 2.0 2.1 3.0"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}", "1.0"),
    ("php", "php", f"php {_LICENSE}", "3.0 3.01"),
    ("psf", "python", f"python software foundation {_LICENSE}", "2.0"),
    ("qpl", "q", f"q public {_LICENSE}", "1.0"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}", "1.1 1.5"),
    ("spl", "sun", f"sun public {_LICENSE}", "1.0"),
    ("sspl", "server", f"server side public {_LICENSE}", "1.0"),
    ("upl", "permissive", f"universal permissive {_LICENSE}", "1.0"),
    ("zpl", "zope", f"zope public {_LICENSE}", "1.1 2.0 2.1"),
)

# Copyleft licenses, whose notices may include an "or later" clause. Same fields as above.
_COPYLEFT_NAMES = (
    ("agpl", "affero", f"(?:gnu )?affero (?:gpl|general public {_LICENSE})", "1.0 3.0"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}", "1.1 1.2 1.3"),
    ("gpl", "general", f"(?:gnu )?general public {_LICENSE}", "1.0 2.0 3.0"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:gpl|general public {_LICENSE})", "2.1 3.0"),
    ("lgpl", "library", f"(?:gnu )?library general public {_LICENSE}", "2.0"),
)

# Labels that are also written as an abbreviation with a version, as in "GPLv3" or "MPL-2.0".
_ABBREVIATIONS = "afl agpl apache apsl busl cddl cecill epl eupl gfdl gpl lgpl lppl mpl odbl ofl sspl"

# Unversioned license names, in English and other languages.
_NAMES = (
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)"),
    ("aal", "assurance", f"attribution assurance {_LICENSE}"),
    ("aladdin", "aladdin", f"aladdin free public {_LICENSE}"),
    ("apache", "apache", "(?:licen(?:ce|cia|za|ça) apache|apache lizenz)"),
    ("beerware", "ware", f"beer ware {_LICENSE}"),
    ("bittorrent", "bittorrent", f"bittorrent open source {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    (
        "bsd",
        "bsd",
        f"(?:bsd (?:style )?(?:{_LICENSE}d?|lizenz)|licen(?:ce|cia|za|ça) bsd)",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-2-clause-patent", "patent", f"bsd (?:2 clause )?(?:plus )?patent {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:bsd 3 clause|(?:3|three) clause bsd)(?: {_LICENSE})?"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd 4 clause|(?:4 clause|four clause|original) bsd)(?: {_LICENSE})?",
    ),
    ("bzip2", "bzip2", f"bzip2 (?:and libbzip2 )?{_LICENSE}"),
    ("c-uda", "computational", "computational use of data agreement"),
    ("cc-pdm", "mark", "public domain mark(?: 1 0)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cc0-1.0", "publicdomain", "creativecommons org publicdomain zero 1 0"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("commons-clause", "clause", "commons clause(?: license condition)?"),
    ("condor", "condor", f"condor public {_LICENSE}"),
    ("cpol", "project", f"code project open {_LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("dsl", "science", f"design science {_LICENSE}"),
    ("entessa", "entessa", f"entessa public {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("gfdl", "dokumentation", "gnu lizenz für freie dokumentation"),
    (
        "gpl",
        "gpl",
        f"(?:gnu gpl|gpl (?:{_LICENSE}d?|lizenz)|licen(?:ce|cia|za|ça) gpl|under the gpl)",
    ),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "pública", "licen(?:cia|ça) pública ge(?:ne)?ral(?: de)?(?: gnu)?"),
    ("gpl", "allgemeine", "allgemeine [öÖ]ffentliche gnu lizenz"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("info-zip", "zip", f"info zip {_LICENSE}"),
    ("iodl", "italian", f"italian open data {_LICENSE}"),
    ("ipa", "ipa", f"ipa font {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("lgpl", "lgpl", f"(?:gnu lgpl|lgpl {_LICENSE}d?|under the lgpl)"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("liliq", "québec", "licence libre du québec"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("miros", "miros", f"miros {_LICENSE}"),
    (
        "mit",
        "mit",
        f"(?:mit (?:licence|licen[cs]ed|style {_LICENSE})|licen(?:ce|cia|za|ça) mit)",
    ),
    ("mit", "lizenz", "der mit lizenz"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit-0", "attribution", "mit no attribution"),
    ("motosoto", "motosoto", f"motosoto open source {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa open source {_LICENSE}"),
    ("ngpl", "nethack", f"nethack general public {_LICENSE}"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("nokia", "nokia", f"nokia open source {_LICENSE}"),
    ("nposl", "profit", f"non profit open software {_LICENSE}"),
    ("o-uda", "agreement", "open use of data agreement"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("open-game", "game", f"open game {_LICENSE}"),
    ("openrail", "openrail", f"(?:creativeml |bigscience )?openrail (?:m|{_LICENSE})"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("opubl", "publication", f"open publication {_LICENSE}"),
    ("parity", "parity", f"parity public {_LICENSE}"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "confidential",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    ("prosperity", "prosperity", f"prosperity public {_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    ("rpsl", "realnetworks", f"realnetworks public source {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("sendmail", "sendmail", f"sendmail {_LICENSE}"),
    ("sgi-b", "sgi", f"sgi free software {_LICENSE} b"),
    ("shl", "solderpad", f"solderpad hardware {_LICENSE}"),
    ("sissl", "standards", f"sun industry standards source {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("tapr-ohl", "tapr", f"tapr open hardware {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "(?:the unlicense|unlicense org)"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("w3c", "w3c", f"w3c (?:software |document )?(?:notice and )?{_LICENSE}"),
    ("watcom", "watcom", f"(?:sybase )?open watcom public {_LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{_LICENSE}"),
    ("x11", "x11", f"(?:mit )?x11 {_LICENSE}"),
    ("xfree86", "xfree86", f"xfree86 (?:1 1 )?{_LICENSE}"),
    ("ypl", "yahoo", f"yahoo public {_LICENSE}"),
    ("zimbra", "zimbra", f"zimbra public {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
)

# Phrases that suggest terms of use without naming a license.
_HINTS = (
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    (
        "no-redistribution",
        "permission",
        "may not be (?:reproduced|copied|redistributed) without (?:[^ ]+ ){0,4}permission",
    ),
    (
        "non-commercial",
        "commercial",
        "(?:for non commercial (?:use|purposes) only|not for commercial use)",
    ),
    ("public-domain", "domain", "in the public domain"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
)

# Negations: phrases that name a license without granting it.
_LICENSE_NAME_PATTERN = (
    f"(?:the )?(?:[^ ]+ ){{1,4}}?{_LICENSE}(?: {_VERSION}[0-9](?: [0-9])?)?"
)
_NEGATIONS = (
    (
        None,
        "licensed",
        f"(?:not|never|no longer) licensed under {_LICENSE_NAME_PATTERN}",
    ),
    (
        None,
        "released",
        f"(?:not|never|no longer) released under {_LICENSE_NAME_PATTERN}",
    ),
    (None, "covered", f"(?:not|no longer) covered by {_LICENSE_NAME_PATTERN}"),
    (None, "incompatible", f"incompatible with {_LICENSE_NAME_PATTERN}"),
    (None, "domain", "not in the public domain"),
)

# Creative Commons conditions beyond attribution, and their valid combinations.
_CC_TERMS = {
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    """Build a regex for a normalized version. Trailing ".0" is optional unless a digit follows."""
    major, minor = version.split(".")
    return f"{major}(?: 0|(?! [0-9](?![^ ])))" if minor == "0" else f"{major} {minor}"


def _build_versioned_signatures() -> Iterator[Signature]:
    publisher = "(?:as published by the free software foundation )?(?:either )?"
    for label, keyword, name, versions in _VERSIONED_NAMES + _COPYLEFT_NAMES:
        yield Signature(label, keyword, name, NAME)
        is_copyleft = any(label == entry[0] for entry in _COPYLEFT_NAMES)
        for version in versions.split():
            variants = [
                (
                    keyword,
                    f"{name} {publisher * is_copyleft}{_VERSION}{_version_pattern(version)}",
                )
            ]
            if label in _ABBREVIATIONS.split():
                variants.append(
                    (label, f"{label} {_VERSION}{_version_pattern(version)}")
                )
                variants.append(
                    (f"{label}v{version[0]}", f"{label}v{_version_pattern(version)}")
                )
            for variant_keyword, pattern in variants:
                yield Signature(
                    f"{label}-{version}", variant_keyword, pattern, VERSIONED
                )
                if is_copyleft:
                    or_later_label = f"{label}-{version}-or-later"
                    yield Signature(
                        or_later_label,
                        variant_keyword,
                        f"{pattern} {_OR_LATER}",
                        VERSIONED,
                    )


def _build_creative_commons_signatures() -> Iterator[Signature]:
    for code in _CC_LICENSES:
        short_name = code.replace("-", " ")
        terms = " ".join(
            ["attribution", *(_CC_TERMS[term] for term in short_name.split()[1:])]
        )
        variants = (
            ("cc", f"cc {short_name}"),
            ("commons", f"creative commons {terms}"),
            ("creativecommons", f"creativecommons org licenses {short_name}"),
        )
        for keyword, pattern in variants:
            yield Signature(f"cc-{code}", keyword, pattern, NAME)
            for version in _CC_VERSIONS:
                versioned_pattern = f"{pattern} {_version_pattern(version)}"
                yield Signature(
                    f"cc-{code}-{version}", keyword, versioned_pattern, VERSIONED
                )


def _build_spdx_signatures(signatures: list[Signature]) -> Iterator[Signature]:
    """Yield an SPDX tag rule for each license label in ``signatures``, ignoring hints."""
    for label in sorted(
        {rule.label for rule in signatures if rule.label and rule.priority > HINT}
    ):
        normalized_label = label.replace("-", " ").replace(".", " ")
        yield Signature(
            label, "spdx", f"spdx license identifier {normalized_label}", IDENTIFIER
        )


def _build_all_signatures() -> tuple[Signature, ...]:
    tiers = (
        (_NEGATIONS, DENIAL),
        (_LICENSE_PHRASES, WORDING),
        (_NAMES, NAME),
        (_HINTS, HINT),
    )
    static_rules = [
        Signature(*rule, priority) for rules, priority in tiers for rule in rules
    ]
    signatures = [
        *FAMILY_NAMES,
        *static_rules,
        *_build_versioned_signatures(),
        *_build_creative_commons_signatures(),
    ]
    return (*signatures, *_build_spdx_signatures(signatures))


SIGNATURES = _build_all_signatures()
