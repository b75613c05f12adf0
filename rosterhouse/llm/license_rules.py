"""Signature rules for license detection.

Patterns are matched against normalized text: lowercased, with ASCII punctuation removed and words
separated by one space, so "Apache-2.0" becomes "apache 2 0". The word in angle brackets is the
rule's keyword. Every match contains it, so it is used to prefilter texts before the pattern runs.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

_KEYWORD_PATTERN = re.compile(r"<([^<>=! ]+)>")


class Priority(IntEnum):
    """The type of evidence a rule matches. When detections overlap, the higher priority wins."""

    HINT = 1
    NAME = 2
    STATEMENT = 3
    IDENTIFIER = 4
    DENIAL = 5


CONFIDENCE_BY_PRIORITY = {
    Priority.HINT: 0.3,
    Priority.NAME: 0.6,
    Priority.STATEMENT: 0.9,
    Priority.IDENTIFIER: 1.0,
    Priority.DENIAL: 0.0,
}


@dataclass(frozen=True)
class Rule:
    """A license detection rule.

    A rule whose ``label`` is None only suppresses others. A ``pinned`` rule is never suppressed.
    """

    label: str | None
    priority: Priority
    signature: str
    pinned: bool = False

    @property
    def keyword(self) -> str:
        (keyword,) = _KEYWORD_PATTERN.findall(self.signature)
        return keyword

    @property
    def pattern(self) -> str:
        return _KEYWORD_PATTERN.sub(r"\1", self.signature)


BASE_PHRASES = {
    "mit": "under the <mit> license",
    "apache-2": "<apache> license version 2",
    "cc-by-nc": "cc by <nc>",
}

# Versioned licenses, as (versions, full name pattern, short identifier).
_VERSIONED_LICENSES = (
    ("1.0 1.1 2.0", "<apache> (?:software )?licen[cs]e", "apache"),
    ("1.0 2.0 3.0", "(?:gnu )?<general> public licen[cs]e", "gpl"),
    ("2.0 2.1 3.0", "(?:gnu )?(?:lesser|library) <general> public licen[cs]e", "lgpl"),
    ("1.0 3.0", "(?:gnu )?<affero> general public licen[cs]e", "agpl"),
    ("1.1 1.2 1.3", "(?:gnu )?free <documentation> licen[cs]e", "gfdl"),
    ("1.0 1.1 2.0", "<mozilla> public licen[cs]e", "mpl"),
    ("1.0 2.0", "<eclipse> public licen[cs]e", "epl"),
    ("1.0 1.1 1.2", "<european> union public licen[cs]e", "eupl"),
    ("1.0 1.1", "common development and <distribution> licen[cs]e", "cddl"),
    ("2.1 3.0", "<academic> free licen[cs]e", "afl"),
    ("2.1 3.0", "open <software> licen[cs]e", "osl"),
    ("1.0 1.1", "(?:sil )?open <font> licen[cs]e", "ofl"),
    ("1.0 2.0", "<educational> community licen[cs]e", "ecl"),
    ("1.0", "open <database> licen[cs]e", "odbl"),
    ("1.0", "<boost> software licen[cs]e", "bsl"),
    ("1.1", "<business> source licen[cs]e", "busl"),
    ("1.0", "<server> side public licen[cs]e", "sspl"),
    ("1.0", "universal <permissive> licen[cs]e", "upl"),
)

# Maps each Creative Commons license code to a pattern for its spelled-out terms.
_CREATIVE_COMMONS_TERMS = {
    "by": "",
    "by-sa": " share ?alike",
    "by-nd": " no ?deriv(?:s|atives|ative works)",
    "by-nc": " non ?commercial",
    "by-nc-sa": " non ?commercial share ?alike",
    "by-nc-nd": " non ?commercial no ?deriv(?:s|atives|ative works)",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_DENIAL_PATTERNS = (
    "<not> (?:licen[cs]ed|released|distributed|available|covered) (?:under|by) (?:the |an? )?[^ ]+",
    "no <longer> (?:licen[cs]ed|released|distributed|available) under (?:the |an? )?[^ ]+",
    "<not> (?:in|part of) the public domain",
    "<incompatible> with (?:the )?[^ ]+",
    "<compatible> with (?:the )?[^ ]+",
    "<unlike> the [^ ]+",
)

_IDENTIFIER_PATTERNS = {
    "mit": [
        "<spdx> license identifier mit",
        "<opensource> org licenses? mit",
        "<mit> license org",
    ],
    "mit-0": ["<spdx> license identifier mit 0"],
    "isc": ["<spdx> license identifier isc", "<opensource> org licenses? isc"],
    "0bsd": ["<spdx> license identifier 0bsd"],
    "bsd-2-clause": [
        "<spdx> license identifier bsd 2 clause",
        "<opensource> org licenses? bsd 2",
    ],
    "bsd-3-clause": [
        "<spdx> license identifier bsd 3 clause",
        "<opensource> org licenses? bsd 3",
    ],
    "bsd-4-clause": ["<spdx> license identifier bsd 4 clause"],
    "zlib": ["<spdx> license identifier zlib"],
    "unlicense": ["<spdx> license identifier unlicense", "<unlicense> org"],
    "wtfpl": ["<spdx> license identifier wtfpl", "<wtfpl> net"],
    "cc0": ["<spdx> license identifier cc0", "<creativecommons> org publicdomain zero"],
    "public-domain": ["<creativecommons> org publicdomain mark"],
    "apache-2": ["<apache> org licenses license 2 0"],
    "gpl-2": ["<gnu> org licenses (?:old licenses )?gpl 2 0"],
    "gpl-3": ["<gnu> org licenses gpl 3 0"],
    "lgpl-2.1": ["<gnu> org licenses (?:old licenses )?lgpl 2 1"],
    "lgpl-3": ["<gnu> org licenses lgpl 3 0"],
    "agpl-3": ["<gnu> org licenses agpl 3 0"],
    "mpl-2": ["<mozilla> org mpl 2 0"],
    "epl-1": ["<eclipse> org legal epl v10"],
    "epl-2": ["<eclipse> org legal epl 2 0"],
    "odbl-1": ["<opendatacommons> org licenses odbl"],
    "odc-by": ["<opendatacommons> org licenses by"],
    "ogl-uk": ["<nationalarchives> gov uk doc open government licence"],
}

_STATEMENT_PATTERNS = {
    "mit": [
        "permission is <hereby> granted free of charge to any person obtaining a copy",
        "under (?:the terms of )?(?:the |an )?<mit> (?:x11 |expat )?licen[cs]e",
        "(?:licen[cs]ed|released|distributed) under (?:the )?<mit>",
        "unter der mit <lizenz>",
        "sous (?:la )?<licence> mit",
        "bajo (?:la )?<licencia> mit",
    ],
    "mit-0": ["mit no <attribution>"],
    "isc": [
        "distribute this software for any purpose with or without fee is <hereby> granted"
    ],
    "0bsd": ["(?:zero|0) clause <bsd>", "<bsd> zero clause"],
    "bsd": ["<redistribution> and use in source and binary forms"],
    "bsd-2-clause": ["<bsd> (?:2|two) clause", "(?:(?:2|two) clause|simplified) <bsd>"],
    "bsd-3-clause": [
        "<bsd> (?:3|three) clause",
        "(?:(?:3|three) clause|new|modified|revised) <bsd> licen[cs]e",
        "may be used to <endorse> or promote products derived from this software",
    ],
    "bsd-4-clause": [
        "<bsd> (?:4|four) clause",
        "all <advertising> materials mentioning features or use of this software",
    ],
    "apache-2": [
        "licensed to the <apache> software foundation asf under one or more contributor",
        "<apache> lizenz (?:version )?2",
        "licen(?:ce|cia) <apache> (?:versi[oó]n )?2",
    ],
    "mpl-2": ["if a copy of the <mpl> was not distributed with this file"],
    "bsl-1": [
        "permission is <hereby> granted free of charge to any person or organization"
    ],
    "zlib": ["the origin of this software must not be <misrepresented>"],
    "unlicense": ["free and <unencumbered> software released into the public domain"],
    "beerware": ["you can buy me a <beer> in return"],
    "json": ["the software shall be used for good not <evil>"],
    "artistic-1": ["<artistic> licen[cs]e (?:version |v ?)?1 0"],
    "artistic-2": ["<artistic> licen[cs]e (?:version |v ?)?2 0"],
    "elastic-2": ["<elastic> licen[cs]e (?:version |v ?)?2"],
    "cc0": [
        "<cc0> 1 0(?: universal)?(?: public domain dedication)?",
        "has <waived> all copyright and related or neighbou?ring rights",
    ],
    "public-domain": [
        "(?:released|placed|dedicated|put) (?:in|into|to) the public <domain>"
    ],
    "proprietary": [
        "<unauthorized> (?:copying|reproduction|use) (?:[^ ]+ ){0,8}?is strictly prohibited",
        "no part of this (?:[^ ]+ ){1,3}?may be <reproduced>",
        "may not be <reproduced> (?:[^ ]+ ){0,12}?without (?:[^ ]+ ){0,3}?(?:permission|consent)",
        "<proprietary> and confidential",
    ],
}

# Phrases from the body of each license, used to detect its full text when the title is missing.
_LICENSE_TEXT_PATTERNS = {
    "apache-2": [
        "you may not use this file except in <compliance> with the license",
        "terms and conditions for use <reproduction> and distribution",
        "how to apply the <apache> license to your work",
    ],
    "apache-1.1": ["includes software developed by the <apache> software foundation"],
    "gpl": [
        "this program is free software you can <redistribute> it and or modify it",
        "does not permit <incorporating> your program into proprietary programs",
    ],
    "gpl-3": [
        "is a free <copyleft> license for software and other kinds of works the licenses"
    ],
    "agpl-3": [
        "designed to ensure <cooperation> with the community in the case of network server",
        "all users interacting with it <remotely> through a computer network",
    ],
    "lgpl": [
        "this library is free software you can <redistribute> it and or modify it"
    ],
    "gfdl": [
        "with no <invariant> sections no front cover texts",
        "to make a manual <textbook> or other (?:functional and useful|written) document free",
    ],
    "fsfap": [
        "are permitted in any medium without <royalty> provided the copyright notice"
    ],
    "fsful": [
        "gives <unlimited> permission to copy (?:and or distribute|distribute and modify)"
    ],
    "classpath-exception": [
        "give you permission to link this library with independent <modules>"
    ],
    "gcc-exception": ["<gcc> runtime library exception"],
    "llvm-exception": ["<llvm> exceptions?"],
    "font-exception": [
        "if you create a document which uses this font and <embed> this font"
    ],
    "mit": [
        "shall be included in all copies or <substantial> portions of the software"
    ],
    "x11": ["the name of the x <consortium> shall not be used in advertising"],
    "hpnd": ["and this permission notice appear in supporting <documentation>"],
    "postgresql": ["without fee and without a written agreement is <hereby> granted"],
    "ncsa": ["to deal with the software without <restriction>"],
    "bsd-3-clause-clear": [
        "no express or <implied> licenses to any party s patent rights"
    ],
    "openssl": ["includes software developed by the <openssl> project"],
    "ssleay": ["includes <cryptographic> software written by"],
    "php": ["this product includes <php> software freely available from"],
    "psf": ["this license agreement is between the <python> software foundation"],
    "unicode": ["obtaining a copy of (?:the )?<unicode> data files"],
    "libpng": ["the <png> reference library is supplied as is"],
    "ijg": ["based in part on the work of the independent <jpeg> group"],
    "ftl": ["<freetype> project license"],
    "blessing": ["in place of a legal notice here is a <blessing>"],
    "artistic-1-or-gpl": ["under the same terms as <perl> itself"],
    "ruby": ["under the same terms as <ruby>"],
    "vim": ["vim is <charityware>"],
    "mpl-1.1": ["the initial <developer> of the original code is"],
    "mpl-2": ["this source code form is <subject> to the terms of the"],
    "epl": [
        "any use reproduction or distribution of the program constitutes <recipient> s"
    ],
    "cddl": ["include this <cddl> header in each file"],
    "eupl": ["as soon they will be approved by the european <commission>"],
    "ms-pl": ["this license <governs> use of the accompanying software"],
    "ofl": [
        "with reserved <font> names?",
        "neither the <font> software nor any of its individual",
    ],
    "lppl": ["this work has the <lppl> maintenance status"],
    "sspl-1": ["offering the program as a service if you make the <functionality>"],
    "busl-1.1": ["the <licensor> may make an additional use grant"],
    "elastic-2": [
        "provide the software to third parties as a <hosted> or managed service"
    ],
    "commons-clause": [
        "the license does not <grant> to you the right to sell the software"
    ],
    "polyform-noncommercial": ["<polyform> noncommercial"],
    "polyform-shield": ["<polyform> shield"],
    "polyform-small-business": ["<polyform> small business"],
    "blueoak-1": ["blue <oak> model license"],
    "hippocratic": ["<hippocratic> licen[cs]e"],
    "mulanpsl": ["<mulan> (?:psl|permissive software license)"],
    "w3c": ["<w3c> software (?:and document )?notice and license"],
    "ietf-trust": ["subject to bcp 78 and the <ietf> trust s legal provisions"],
    "cdla-permissive": [
        "community data license agreement <permissive>",
        "<cdla> permissive",
    ],
    "cdla-sharing": ["community data license agreement <sharing>", "<cdla> sharing"],
    "dbcl": ["<database> contents licen[cs]e"],
    "etalab": ["licence <ouverte>"],
    "dl-de": ["<datenlizenz> deutschland"],
    "ogl-uk": [
        "contains public <sector> information licensed under the open government licence"
    ],
    "ogl-canada": ["open government licence <canada>"],
    "open-publication": ["open <publication> licen[cs]e"],
    "open-game": ["open <game> licen[cs]e"],
    "free-art": ["free <art> licen[cs]e", "licence art <libre>"],
    "creative-commons": [
        "creative <commons> corporation (?:creative commons )?is not a law firm"
    ],
    "cc0": [
        "affirmer hereby <overtly> fully permanently irrevocably and unconditionally waives"
    ],
    "public-domain": [
        "the author <disclaims> copyright",
        "not subject to <copyright> protection in the united states",
        "free of known <restrictions> under copyright law",
        "ist <gemeinfrei>",
        "(?:est|placée?) dans le <domaine> public",
        "(?:es de|está en el) <dominio> público",
    ],
    "proprietary": [
        "is <licensed> not sold",
        "end user licen[cs]e <agreement>",
        "may not (?:[^ ]+ ){0,4}?reverse engineer <decompile>",
        "may not be published broadcast <rewritten> or redistributed",
        "<nachdruck> (?:[^ ]+ ){0,4}?(?:verboten|nur mit genehmigung)",
        "<reproduction> (?:[^ ]+ ){0,6}?interdite",
        "<prohibida> (?:su|la) reproducción",
    ],
}

_NAME_PATTERNS = {
    "mit": [
        "<mit> licen[cs]ed?",
        "<expat> licen[cs]e",
        "mit <lizenz>",
        "<licencia> mit",
    ],
    "isc": ["<isc> licen[cs]ed?"],
    "bsd": ["<bsd> (?:style )?licen[cs]ed?"],
    "gpl": ["(?:gnu )?<gpl>"],
    "lgpl": ["(?:gnu )?<lgpl>"],
    "agpl": ["(?:gnu )?<agpl>"],
    "gfdl": ["<gfdl>", "gnu <fdl>"],
    "eupl": ["<eupl>"],
    "odbl": ["<odbl>"],
    "cecill": ["<cecill>"],
    "zlib": ["<zlib> (?:libpng )?licen[cs]e"],
    "unlicense": ["the <unlicense>"],
    "wtfpl": ["<wtfpl>"],
    "psf": ["<python> software foundation licen[cs]e"],
    "postgresql": ["<postgresql> licen[cs]e"],
    "openssl": ["<openssl> licen[cs]e"],
    "php": ["<php> licen[cs]e"],
    "ncsa": ["<ncsa> open source licen[cs]e"],
    "lppl": ["<latex> project public licen[cs]e"],
    "ms-pl": ["<microsoft> public licen[cs]e"],
    "ms-rl": ["<microsoft> reciprocal licen[cs]e"],
    "ogl-uk": ["open <government> licen[cs]e"],
    "odc-by": ["open data <commons> attribution licen[cs]e"],
    "pddl": ["public domain <dedication> and licen[cs]e"],
    "openrail": ["<openrail>", "open <rail> m"],
    "commons-clause": ["<commons> clause licen[cs]e condition"],
    "cc0": ["<cc0>", "creative <commons> zero"],
    "all-rights-reserved": [
        "all rights <reserved>",
        "alle rechte <vorbehalten>",
        "tous droits <réservés>",
        "todos los derechos <reservados>",
    ],
}

_HINT_PATTERNS = {
    "creative-commons": ["creative <commons>", "some rights <reserved>"],
    "public-domain": ["public <domain>"],
    "non-commercial": [
        "for non <commercial> (?:use|purposes) only",
        "not for <commercial> use",
    ],
    "research-only": ["for (?:academic )?<research> (?:use|purposes) only"],
    "copyright": ["<copyright> (?:c |© )?(?:19|20)[0-9]{2}", "<©> (?:19|20)[0-9]{2}"],
    "unknown-license": [
        "<licensed> under (?:the |an? )?[^ ]+",
        "<spdx> license identifier [^ ]+",
    ],
}

_VERSION_END_PATTERN = "(?! [0-9]{1,2} )"
_LICENSE_PREFIX_PATTERN = (
    "licen[cs]ed?|(?:licen[cs]ed|released|distributed|available) under(?: the)?"
)


def _build_versioned_rules() -> Iterator[Rule]:
    for versions, name, short_id in _VERSIONED_LICENSES:
        for version in versions.split():
            label = f"{short_id}-{version.removesuffix('.0')}"
            version_pattern = _build_version_pattern(version)
            yield Rule(
                label,
                Priority.IDENTIFIER,
                f"<spdx> license identifier {short_id} {version_pattern}",
            )
            yield Rule(
                label,
                Priority.STATEMENT,
                f"{name} (?:{short_id} )?(?:version |v ?)?{version_pattern}",
            )
            abbreviated = (
                f"<{short_id}> (?:version |v ?)?{version_pattern}{_VERSION_END_PATTERN}"
            )
            if not short_id.endswith("gpl"):
                yield from _build_ambiguous_name_rules(label, abbreviated)
            else:
                compact = f"<{short_id}v{version_pattern[0]}>{version_pattern[1:]}"
                fsf_prefix = (
                    f"{name} as published by the free software foundation (?:either )?"
                )
                yield Rule(label, Priority.STATEMENT, abbreviated)
                yield Rule(label, Priority.STATEMENT, compact)
                yield Rule(
                    label, Priority.STATEMENT, f"{fsf_prefix}version {version_pattern}"
                )
        yield Rule(short_id, Priority.NAME, name)


def _build_creative_commons_rules() -> Iterator[Rule]:
    version_patterns = {
        f"-{v.removesuffix('.0')}": f" {_build_version_pattern(v)}"
        for v in _CREATIVE_COMMONS_VERSIONS
    }
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        for suffix, version_pattern in [("", ""), *version_patterns.items()]:
            label = f"cc-{code}{suffix}"
            short_form = code.replace("-", " ") + version_pattern
            yield Rule(
                label,
                Priority.IDENTIFIER,
                f"<creativecommons> org licenses {short_form}",
            )
            if short_form == "by":
                yield from _build_ambiguous_name_rules(
                    label, "<cc> by(?! (?:sa|nd|nc|[0-9]) )"
                )
            else:
                yield Rule(label, Priority.STATEMENT, f"<cc> {short_form}")
            long_form = f"(?:creative commons|cc) <attribution>{terms}{version_pattern}"
            yield Rule(label, Priority.STATEMENT, long_form)


def _build_ambiguous_name_rules(label: str, signature: str) -> Iterator[Rule]:
    """Yield rules that require a licensing term next to an ambiguous short name.

    On its own, the name could also match a product name or ordinary words.
    """
    yield Rule(label, Priority.STATEMENT, f"{signature} licen[cs]ed?")
    yield Rule(label, Priority.STATEMENT, f"(?:{_LICENSE_PREFIX_PATTERN}) {signature}")


def _build_signature_rules(
    priority: Priority, signatures: dict[str, list[str]]
) -> Iterator[Rule]:
    return (
        Rule(label, priority, pattern)
        for label, patterns in signatures.items()
        for pattern in patterns
    )


def _build_version_pattern(version: str) -> str:
    """Convert a version to a pattern in which a trailing zero is optional."""
    return version.replace(".0", "(?: 0)?").replace(".", " ")


# Order matters: when rules of equal priority match the same span, the first one wins.
RULES = (
    *(
        Rule(label, Priority.STATEMENT, phrase, pinned=True)
        for label, phrase in BASE_PHRASES.items()
    ),
    *(Rule(None, Priority.DENIAL, signature) for signature in _DENIAL_PATTERNS),
    *_build_signature_rules(Priority.IDENTIFIER, _IDENTIFIER_PATTERNS),
    *_build_signature_rules(Priority.STATEMENT, _STATEMENT_PATTERNS),
    *_build_signature_rules(Priority.STATEMENT, _LICENSE_TEXT_PATTERNS),
    *_build_versioned_rules(),
    *_build_creative_commons_rules(),
    *_build_signature_rules(Priority.NAME, _NAME_PATTERNS),
    *_build_signature_rules(Priority.HINT, _HINT_PATTERNS),
)
