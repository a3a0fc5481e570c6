"""License detection signatures, in priority order.

Patterns match whole words in normalized text: A to Z are lowercased and each run of ASCII punctuation or whitespace
is collapsed to one space, so "GPL-2.0" becomes "gpl 2 0". Every match must contain all of the rule's keywords;
``a|b`` means either keyword.
"""

from __future__ import annotations

from dataclasses import dataclass

# Maximum number of words a pattern may match. Bounds the distance between the starts of overlapping detections.
MAX_MATCH_LENGTH = 64


@dataclass(frozen=True)
class Signature:
    """A labeled regex, applied only to texts that contain at least one word from each tuple in ``keywords``."""

    label: str
    keywords: tuple[tuple[str, ...], ...]
    pattern: str
    confidence: float
    base: bool = False


def build_signatures(
    confidence: float, *rules: tuple[str, str, str], base: bool = False
) -> tuple[Signature, ...]:
    """Build signatures with the same confidence from ``(label, keywords, pattern)`` tuples."""
    return tuple(
        Signature(
            label,
            tuple(tuple(group.split("|")) for group in keywords.split()),
            pattern,
            confidence,
            base,
        )
        for label, keywords, pattern in rules
    )


LICENSE_PATTERN = "licen[sc]e"
LICENSE_KEYWORDS = "license|licence"
VERSION_PREFIX_PATTERN = "(?:version |ver |v ?)?"
GPL_PATTERN = f"(?:gnu )?general public {LICENSE_PATTERN}"
FSF_PATTERN = "(?: as published by the free software foundation)?"
OR_LATER_PATTERN = (
    f"(?: of the {LICENSE_PATTERN})? or (?:at your option )?(?:any )?later(?: version)?"
)
CC_BY_PATTERN = "creative commons attribution"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"

# Sentences unique to the text of one license or license family.
LICENSE_TEXT_SIGNATURES = build_signatures(
    1.0,
    (
        "mit",
        "hereby obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial portions",
        "permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "hereby organization",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "isc",
        "hereby fee",
        "with or without fee is hereby granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "hereby fee",
        "with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the name of(?: [^ ]+){1,16} may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent express",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "apache-2.0",
        "compliance file",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license(?: v 2 0)?",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "zlib",
        "plainly altered",
        "altered source versions must be plainly marked as such",
    ),
    ("json", "evil software", "the software shall be used for good not evil"),
    (
        "beerware",
        "beer stuff",
        "you think this stuff is worth it you can buy (?:me|us) a beer",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php(?: software)? freely available from"),
    (
        "postgresql",
        "hereby fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "supporting documentation",
        "this permission notice appear in supporting documentation",
    ),
    (
        "x11",
        "consortium advertising",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "deal restriction", "to deal with the software without restriction"),
    (
        "fsfap",
        "royalty medium",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited foundation",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("gfdl", "invariant", "with no invariant sections(?: with)? no front cover texts"),
    (
        "ofl-1.1",
        "font components",
        "neither the font software nor any of its individual components",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    (
        "ms-pl",
        "governs accompanying",
        "this license governs use of the accompanying software",
    ),
    ("gutenberg", "ebook anyone", "this ebook is for the use of anyone anywhere"),
    (
        "cc-by",
        "unrestricted medium",
        "permits unrestricted use distribution and reproduction in any medium",
    ),
)

EXCEPTION_SIGNATURES = build_signatures(
    0.95,
    ("classpath-exception", "classpath", "(?:gnu )?classpath exception"),
    ("gcc-exception", "gcc", "gcc (?:runtime library )?exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("autoconf-exception", "autoconf", "autoconf (?:configure script )?exception"),
    ("bison-exception", "bison", "bison (?:parser skeleton )?exception"),
    ("font-exception", "font exception", "font (?:embedding )?exception"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
    ("openssl-exception", "openssl", "openssl (?:linking )?exception"),
    ("commons-clause", "commons clause", "commons clause(?: license condition)?"),
)

URL_SIGNATURES = build_signatures(
    0.95,
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("agpl", "gnu org", "gnu org licenses agpl"),
    (
        "lgpl",
        "gnu org",
        "gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)",
    ),
    ("gpl", "gnu org", "gnu org (?:licenses|copyleft) (?:old licenses )?gpl"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl", "sil ofl", "scripts sil org ofl"),
)

# License names and short identifiers that specify a version or an exact set of terms.
EXACT_NAME_SIGNATURES = build_signatures(
    0.9,
    (
        "agpl-3.0-or-later",
        "affero",
        f"(?:gnu )?affero {GPL_PATTERN}{FSF_PATTERN}(?: either)? {VERSION_PREFIX_PATTERN}3(?: 0)?{OR_LATER_PATTERN}",
    ),
    ("agpl-3.0-or-later", "agpl|agplv3|agpl3", "agpl ?v?3(?: 0)? or later"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero {GPL_PATTERN}{FSF_PATTERN} {VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl|agplv3|agpl3", "agpl ?v?3(?: 0)?(?: only)?"),
    (
        "lgpl-3.0-or-later",
        "lesser general",
        f"(?:gnu )?lesser {GPL_PATTERN}{FSF_PATTERN}(?: either)? {VERSION_PREFIX_PATTERN}3(?: 0)?{OR_LATER_PATTERN}",
    ),
    ("lgpl-3.0-or-later", "lgpl|lgplv3|lgpl3", "lgpl ?v?3(?: 0)? or later"),
    (
        "lgpl-3.0",
        "lesser general",
        f"(?:gnu )?lesser {GPL_PATTERN}{FSF_PATTERN} {VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl|lgplv3|lgpl3", "lgpl ?v?3(?: 0)?(?: only)?"),
    (
        "lgpl-2.1-or-later",
        "lesser general",
        f"(?:gnu )?lesser {GPL_PATTERN}{FSF_PATTERN}(?: either)? {VERSION_PREFIX_PATTERN}2 1{OR_LATER_PATTERN}",
    ),
    ("lgpl-2.1-or-later", "lgpl|lgplv2|lgpl2", "lgpl ?v?2 1 or later"),
    (
        "lgpl-2.1",
        "lesser general",
        f"(?:gnu )?lesser {GPL_PATTERN}{FSF_PATTERN} {VERSION_PREFIX_PATTERN}2 1",
    ),
    ("lgpl-2.1", "lgpl|lgplv2|lgpl2", "lgpl ?v?2 1(?: only)?"),
    (
        "lgpl-2.0-or-later",
        "library general",
        f"(?:gnu )?library {GPL_PATTERN}{FSF_PATTERN}(?: either)? {VERSION_PREFIX_PATTERN}2(?: 0)?{OR_LATER_PATTERN}",
    ),
    (
        "lgpl-2.0",
        "library general",
        f"(?:gnu )?library {GPL_PATTERN}{FSF_PATTERN} {VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    ("lgpl-2.0", "lgpl|lgplv2|lgpl2", "lgpl ?v?2(?: 0)?(?: only)?"),
    (
        "gpl-3.0-or-later",
        f"general {LICENSE_KEYWORDS}",
        f"{GPL_PATTERN}{FSF_PATTERN}(?: either)? {VERSION_PREFIX_PATTERN}3(?: 0)?{OR_LATER_PATTERN}",
    ),
    ("gpl-3.0-or-later", "gpl|gplv3|gpl3", "gpl ?v?3(?: 0)? or later"),
    (
        "gpl-3.0",
        f"general {LICENSE_KEYWORDS}",
        f"{GPL_PATTERN}{FSF_PATTERN} {VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    ("gpl-3.0", f"general {LICENSE_KEYWORDS}", f"version 3 of the {GPL_PATTERN}"),
    ("gpl-3.0", "gpl|gplv3|gpl3", "(?:gnu )?gpl(?: version | ?v?)3(?: 0)?(?: only)?"),
    (
        "gpl-2.0-or-later",
        f"general {LICENSE_KEYWORDS}",
        f"{GPL_PATTERN}{FSF_PATTERN}(?: either)? {VERSION_PREFIX_PATTERN}2(?: 0)?{OR_LATER_PATTERN}",
    ),
    ("gpl-2.0-or-later", "gpl|gplv2|gpl2", "gpl ?v?2(?: 0)? or later"),
    (
        "gpl-2.0",
        f"general {LICENSE_KEYWORDS}",
        f"{GPL_PATTERN}{FSF_PATTERN} {VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    ("gpl-2.0", f"general {LICENSE_KEYWORDS}", f"version 2 of the {GPL_PATTERN}"),
    ("gpl-2.0", "gpl|gplv2|gpl2", "(?:gnu )?gpl(?: version | ?v?)2(?: 0)?(?: only)?"),
    (
        "gpl-1.0",
        f"general {LICENSE_KEYWORDS}",
        f"{GPL_PATTERN}{FSF_PATTERN}(?: either)? {VERSION_PREFIX_PATTERN}1(?: 0)?",
    ),
    (
        "gfdl-1.3",
        "documentation|gfdl",
        f"(?:(?:gnu )?free documentation {LICENSE_PATTERN}|gfdl) {VERSION_PREFIX_PATTERN}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation|gfdl",
        f"(?:(?:gnu )?free documentation {LICENSE_PATTERN}|gfdl) {VERSION_PREFIX_PATTERN}1 2",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{LICENSE_PATTERN} )?{VERSION_PREFIX_PATTERN}2 0",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:{VERSION_PREFIX_PATTERN}2 {LICENSE_PATTERN}|{LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}2)",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 1",
    ),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("0bsd", "0bsd|bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("bsd-2-clause-patent", "bsd patent", "bsd 2 clause (?:plus )?patent"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd|freebsd", f"(?:simplified bsd|freebsd) {LICENSE_PATTERN}"),
    (
        "bsd-3-clause-clear",
        "bsd clear",
        f"bsd 3 clause clear|clear bsd {LICENSE_PATTERN}",
    ),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {LICENSE_PATTERN}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE_PATTERN}",
    ),
    (
        "mpl-2.0",
        "mozilla|mpl",
        f"(?:mozilla public {LICENSE_PATTERN}|mpl) {VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla|mpl",
        f"(?:mozilla public {LICENSE_PATTERN}|mpl) {VERSION_PREFIX_PATTERN}1 1",
    ),
    (
        "epl-2.0",
        "eclipse|epl",
        f"(?:eclipse public {LICENSE_PATTERN}|epl) {VERSION_PREFIX_PATTERN}2 0",
    ),
    (
        "epl-1.0",
        "eclipse|epl",
        f"(?:eclipse public {LICENSE_PATTERN}|epl) {VERSION_PREFIX_PATTERN}1 0",
    ),
    (
        "cddl-1.1",
        "distribution|cddl",
        f"(?:common development and distribution {LICENSE_PATTERN}|cddl) {VERSION_PREFIX_PATTERN}1 1",
    ),
    (
        "cddl-1.0",
        "distribution|cddl",
        f"(?:common development and distribution {LICENSE_PATTERN}|cddl) {VERSION_PREFIX_PATTERN}1 0",
    ),
    (
        "eupl-1.2",
        "european|eupl",
        f"(?:european union public {LICENSE_PATTERN}|eupl) {VERSION_PREFIX_PATTERN}1 2",
    ),
    (
        "eupl-1.1",
        "european|eupl",
        f"(?:european union public {LICENSE_PATTERN}|eupl) {VERSION_PREFIX_PATTERN}1 1",
    ),
    (
        "artistic-2.0",
        "artistic",
        f"artistic (?:{LICENSE_PATTERN} )?{VERSION_PREFIX_PATTERN}2 0",
    ),
    (
        "artistic-1.0",
        "artistic",
        f"artistic (?:{LICENSE_PATTERN} )?{VERSION_PREFIX_PATTERN}1 0",
    ),
    (
        "afl-3.0",
        "academic|afl",
        f"(?:academic free {LICENSE_PATTERN}|afl) {VERSION_PREFIX_PATTERN}3 0",
    ),
    (
        "osl-3.0",
        "software|osl 3|v3",
        f"(?:open software {LICENSE_PATTERN}|osl) {VERSION_PREFIX_PATTERN}3 0",
    ),
    (
        "ecl-2.0",
        "educational|ecl",
        f"(?:educational community {LICENSE_PATTERN}|ecl) {VERSION_PREFIX_PATTERN}2 0",
    ),
    (
        "bsl-1.0",
        "boost|bsl",
        f"boost software {LICENSE_PATTERN}(?: {VERSION_PREFIX_PATTERN}1 0)?|bsl 1 0",
    ),
    (
        "busl-1.1",
        "business|busl 1|v1",
        f"(?:business source {LICENSE_PATTERN}|busl) {VERSION_PREFIX_PATTERN}1 1",
    ),
    (
        "elastic-2.0",
        "elastic",
        f"elastic {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    (
        "lppl-1.3",
        "latex|lppl",
        f"(?:latex project public {LICENSE_PATTERN}|lppl) {VERSION_PREFIX_PATTERN}1 3[abc]?",
    ),
    (
        "ofl-1.1",
        "font|ofl",
        f"(?:(?:sil )?open font {LICENSE_PATTERN}|ofl) {VERSION_PREFIX_PATTERN}1 1",
    ),
    (
        "apsl-2.0",
        "apple|apsl",
        f"(?:apple public source {LICENSE_PATTERN}|apsl) {VERSION_PREFIX_PATTERN}2 0",
    ),
    (
        "zpl-2.1",
        "zope|zpl",
        f"(?:zope public {LICENSE_PATTERN}|zpl) {VERSION_PREFIX_PATTERN}2 1",
    ),
    (
        "cecill-2.1",
        "cecill",
        f"cecill (?:free software )?(?:{LICENSE_PATTERN} )?(?:agreement )?{VERSION_PREFIX_PATTERN}2 1",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "mulanpsl-2.0",
        "mulan|mulanpsl",
        f"mulan(?: ?psl| permissive software {LICENSE_PATTERN}) {VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    ("cc-by-nc-nd", "cc nd", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-nd", "commons attribution", f"{CC_BY_PATTERN} {NC} {ND}"),
    ("cc-by-nc-sa", "cc nc", "cc by nc sa"),
    ("cc-by-nc-sa", "commons attribution", f"{CC_BY_PATTERN} {NC} {SA}"),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nc", "commons attribution", f"{CC_BY_PATTERN} {NC}"),
    ("cc-by-nd", "cc nd", "cc by nd"),
    ("cc-by-nd", "commons attribution", f"{CC_BY_PATTERN} {ND}"),
    ("cc-by-sa", "cc sa", "cc by sa"),
    ("cc-by-sa", "commons attribution", f"{CC_BY_PATTERN} {SA}"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "attribution partage",
        "attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-sa",
        "atribución|reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-nc",
        "attribution commerciale",
        "attribution pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-nc",
        "atribución|reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    (
        "cc-by",
        "commons attribution",
        f"{CC_BY_PATTERN} (?:{LICENSE_PATTERN} )?[1-4] [05]",
    ),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "commons zero", "creative commons zero"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LICENSE_PATTERN} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing cdla|community",
        f"(?:community data {LICENSE_PATTERN} agreement|cdla) sharing",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    ("dl-de-zero", "datenlizenz", "datenlizenz deutschland (?:– )?zero"),
)

# License names that do not specify a version.
NAME_SIGNATURES = build_signatures(
    0.8,
    (
        "mit",
        f"mit|expat {LICENSE_KEYWORDS}|licensed|licenced",
        f"(?:mit|expat) {LICENSE_PATTERN}d?",
    ),
    ("mit", "mit spdx", "spdx license identifier mit"),
    (
        "mit",
        "mit under",
        "(?:licensed|released|distributed|available) under (?:the )?mit",
    ),
    ("x11", "x11", f"x11 {LICENSE_PATTERN}"),
    ("isc", "isc", f"isc {LICENSE_PATTERN}|spdx license identifier isc"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE_PATTERN}d?"),
    ("apache", "apache", f"apache (?:software )?{LICENSE_PATTERN}d?"),
    ("agpl", "affero|agpl", f"(?:gnu )?(?:affero (?:{GPL_PATTERN}|gpl)|agpl)"),
    (
        "lgpl",
        "lesser|library|lgpl",
        f"(?:gnu )?(?:(?:lesser|library) (?:{GPL_PATTERN}|gpl)|lgpl)",
    ),
    ("gpl", "gnu", f"gnu (?:gpl|(?:general )?public {LICENSE_PATTERN})"),
    ("gpl", "gpl", f"gpl {LICENSE_PATTERN}d?|under the gpl"),
    ("gpl", "publique générale", "licence publique générale(?: gnu)?"),
    ("gpl", "pública licencia", "licencia pública general(?: de)?(?: gnu)?"),
    (
        "gfdl",
        "documentation|gfdl",
        f"(?:gnu )?free documentation {LICENSE_PATTERN}|gfdl",
    ),
    ("mpl", "mozilla", f"mozilla public {LICENSE_PATTERN}"),
    ("npl", "netscape", f"netscape public {LICENSE_PATTERN}"),
    ("epl", "eclipse", f"eclipse public {LICENSE_PATTERN}"),
    ("edl", "eclipse", f"eclipse distribution {LICENSE_PATTERN}"),
    ("cpl", f"common {LICENSE_KEYWORDS}", f"common public {LICENSE_PATTERN}"),
    ("cpal", "common attribution", f"common public attribution {LICENSE_PATTERN}"),
    ("ipl", "ibm", f"ibm public {LICENSE_PATTERN}"),
    (
        "cddl",
        "distribution|cddl",
        f"common development and distribution {LICENSE_PATTERN}|cddl",
    ),
    ("eupl", "european|eupl", f"european union public {LICENSE_PATTERN}|eupl"),
    ("cecill", "cecill", "cecill"),
    (
        "artistic",
        "artistic perl|clarified",
        f"(?:perl|clarified) artistic {LICENSE_PATTERN}",
    ),
    ("afl", f"academic {LICENSE_KEYWORDS}", f"academic free {LICENSE_PATTERN}"),
    ("osl", f"software {LICENSE_KEYWORDS}", f"open software {LICENSE_PATTERN}"),
    ("ms-pl", "microsoft|ms public|pl", f"microsoft public {LICENSE_PATTERN}|ms pl"),
    ("ms-rl", "reciprocal|rl", f"microsoft reciprocal {LICENSE_PATTERN}|ms rl"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE_PATTERN}"),
    ("qpl", f"q {LICENSE_KEYWORDS}", f"q public {LICENSE_PATTERN}"),
    ("upl", "permissive", f"universal permissive {LICENSE_PATTERN}"),
    ("sspl", "server|sspl", f"server side public {LICENSE_PATTERN}|sspl"),
    ("busl", f"business {LICENSE_KEYWORDS}", f"business source {LICENSE_PATTERN}"),
    ("fsl", f"functional {LICENSE_KEYWORDS}", f"functional source {LICENSE_PATTERN}"),
    ("psf", "python|psf", f"(?:python software foundation|psf) {LICENSE_PATTERN}"),
    ("php", "php", f"php {LICENSE_PATTERN}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE_PATTERN}"),
    ("vim", "vim", f"vim {LICENSE_PATTERN}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE_PATTERN}"),
    ("openssl", "openssl|ssleay", f"(?:openssl|ssleay) {LICENSE_PATTERN}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE_PATTERN}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE_PATTERN}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE_PATTERN}"),
    ("nasa", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )?(?:and document )?(?:notice and )?{LICENSE_PATTERN}",
    ),
    (
        "unicode",
        "unicode",
        f"unicode (?:inc )?(?:data files and software )?{LICENSE_PATTERN}",
    ),
    ("openldap", "openldap", f"openldap public {LICENSE_PATTERN}"),
    ("lppl", "latex|lppl", f"latex project public {LICENSE_PATTERN}|lppl"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE_PATTERN}"),
    ("blueoak", "oak", f"blue oak model {LICENSE_PATTERN}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE_PATTERN}"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer|beerware", f"beer ?ware {LICENSE_PATTERN}"),
    ("cc-by", "commons attribution", CC_BY_PATTERN),
    ("odbl", "database|odbl", f"open database {LICENSE_PATTERN}|odbl"),
    (
        "odc-by",
        "commons|odc",
        f"open data commons attribution {LICENSE_PATTERN}|odc by",
    ),
    ("pddl", "dedication", f"public domain dedication (?:and )?{LICENSE_PATTERN}"),
    ("ogl", f"government {LICENSE_KEYWORDS}", f"open government {LICENSE_PATTERN}"),
    ("opl-uk", f"parliament {LICENSE_KEYWORDS}", f"open parliament {LICENSE_PATTERN}"),
    ("etalab", "ouverte", "licence ouverte"),
    (
        "free-art",
        f"art {LICENSE_KEYWORDS}",
        f"free art {LICENSE_PATTERN}|licence art libre",
    ),
    (
        "open-publication",
        f"publication {LICENSE_KEYWORDS}",
        f"open publication {LICENSE_PATTERN}",
    ),
    ("open-game", f"game {LICENSE_KEYWORDS}", f"open game {LICENSE_PATTERN}"),
    (
        "openrail",
        "openrail|rail",
        f"(?:creativeml|bigscience) open ?rail(?: m)?|open ?rail(?: m)? {LICENSE_PATTERN}",
    ),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{LICENSE_PATTERN}"),
)

# Copyright and usage notices that do not name a specific license.
NOTICE_SIGNATURES = build_signatures(
    0.6,
    (
        "public-domain",
        "domain public",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain public",
        "this (?:work|file|code|software|text|image) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    (
        "us-government-work",
        "government work",
        "is a work of the (?:u s|united states) (?:federal )?government",
    ),
    ("crown-copyright", "crown copyright", "crown copyright"),
    ("creative-commons", "creative commons", f"creative commons {LICENSE_PATTERN}"),
    (
        "non-commercial",
        "commercial|noncommercial",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "(?:not for|may not be used for) commercial (?:use|purposes)",
    ),
    (
        "research-only",
        "research only",
        "for (?:academic |educational and )?research (?:use|purposes) only",
    ),
    (
        "proprietary",
        "proprietary confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "unauthorized|unauthorised",
        "unauthori[sz]ed (?:copying|reproduction)(?: [^ ]+){0,10} prohibited",
    ),
    ("eula", f"user {LICENSE_KEYWORDS}", f"end user {LICENSE_PATTERN} agreement"),
    (
        "no-redistribution",
        "reproduced",
        "no part of this (?:[^ ]+ ){1,2}may be reproduced",
    ),
    (
        "no-redistribution",
        "redistributed",
        "may not be (?:published broadcast rewritten or )?redistributed",
    ),
    (
        "no-ai-training",
        "train|training",
        "not be used (?:to train|for training) (?:ai|language) models",
    ),
    (
        "no-text-mining",
        "mining rights",
        "rights (?:are reserved including those )?for text and data mining",
    ),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "réservés", "tous droits réservés"),
    ("reserved", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
)

# Phrases whose labels are always reported, even when they are part of a longer match.
BASE_PHRASE_SIGNATURES = build_signatures(
    0.5,
    ("cc-by", "cc", "cc by"),
    ("gpl", "general license", "general public license"),
    ("reserved", "rights reserved", "all rights reserved"),
    base=True,
)

SIGNATURES = (
    LICENSE_TEXT_SIGNATURES
    + EXCEPTION_SIGNATURES
    + URL_SIGNATURES
    + EXACT_NAME_SIGNATURES
    + NAME_SIGNATURES
    + NOTICE_SIGNATURES
    + BASE_PHRASE_SIGNATURES
)
