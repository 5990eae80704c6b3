"""License signature rules, ordered from strongest to weakest evidence.

Each rule has a label, keywords and a regular expression, and is evaluated only on texts that contain one of its
keywords as a word. Patterns match whole words in lowercased text whose punctuation and whitespace are collapsed to
single spaces, so "Apache-2.0" becomes "apache 2 0". Placeholders in braces are expanded from ``REGEX_FRAGMENTS``.
A group named ``lead`` is a required prefix that is excluded from the reported span.
"""

import math
import re
from dataclasses import dataclass

REGEX_FRAGMENTS = {
    "UNDER": "(?:under|subject to|governed by|covered by) (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?",
    "SPDX": "(?P<lead>spdx {LICENSE} identifier(?:(?: [^ ]+){1,5} (?:or|and))?) ",
    "LICENSE": "licen[cs]e",
    "LICENSED": "licen[cs]ed",
    "V": "(?:version |ver |v ?)?",
    "AT": "(?:v?| {V})",
    "GAP": "(?:[^ ]+ ){0,12}?",
    "GPL": "general public {LICENSE}",
    "FSF": "(?:as published by the free software foundation )?(?:either )?",
    "CC": "(?:cc|creative commons)",
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
    "OSI": "opensource org licenses?",
}

# False positives that resemble a license grant. They are not reported and suppress any overlapping match.
EXCLUSION_PATTERNS = [
    (
        None,
        "not never",
        "(not|never) (be |been )?({LICENSED}|released|distributed|available) {UNDER}( ?[^ ]+){1,2}",
    ),
    (
        None,
        "longer",
        "no longer ({LICENSED}|released|distributed|available) {UNDER}( ?[^ ]+){1,2}",
    ),
    (
        None,
        "compatible incompatible",
        "(in)?compatible with (the )?(gnu )?([al]?gpl(v[23])?|mit|bsd|apache|{GPL})",
    ),
    (None, "compatible incompatible", "[al]?gpl(v[23])? (in)?compatible"),
    (None, "plate plates", "{LICENSE} plates?"),
    (None, "not", "not (yet )?in the public domain"),
    (None, "domain", "public domain (names?|servers?|registry)"),
    (None, "gpl", "(voiture|carburant|essence|auto|impianto) (au |a )?gpl"),
]

# Machine-readable SPDX license identifiers.
SPDX_PATTERNS = [
    ("0bsd", "spdx", "{SPDX}0bsd"),
    ("afl-3", "spdx", "{SPDX}afl 3 0"),
    ("agpl-3", "spdx", "{SPDX}agpl 3 0"),
    ("apache-1.1", "spdx", "{SPDX}apache 1 1"),
    ("apache-2", "spdx", "{SPDX}apache 2 0"),
    ("artistic-1", "spdx", "{SPDX}artistic 1 0"),
    ("artistic-2", "spdx", "{SPDX}artistic 2 0"),
    ("blueoak-1", "spdx", "{SPDX}blueoak 1 0 0"),
    ("boost-1", "spdx", "{SPDX}bsl 1 0"),
    ("bsd-2-clause", "spdx", "{SPDX}bsd 2 clause"),
    ("bsd-3-clause", "spdx", "{SPDX}bsd 3 clause"),
    ("bsd-4-clause", "spdx", "{SPDX}bsd 4 clause"),
    ("busl-1.1", "spdx", "{SPDX}busl 1 1"),
    ("cc-by", "spdx", "{SPDX}cc by [1-4] [05]"),
    ("cc-by-nc", "spdx", "{SPDX}cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", "spdx", "{SPDX}cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "spdx", "{SPDX}cc by nc sa [1-4] [05]"),
    ("cc-by-nd", "spdx", "{SPDX}cc by nd [1-4] [05]"),
    ("cc-by-sa", "spdx", "{SPDX}cc by sa [1-4] [05]"),
    ("cc0", "spdx", "{SPDX}cc0 1 0"),
    ("cddl", "spdx", "{SPDX}cddl 1 [01]"),
    ("epl-1", "spdx", "{SPDX}epl 1 0"),
    ("epl-2", "spdx", "{SPDX}epl 2 0"),
    ("eupl", "spdx", "{SPDX}eupl 1 [012]"),
    ("gfdl", "spdx", "{SPDX}gfdl 1 [123]"),
    ("gpl-1", "spdx", "{SPDX}gpl 1 0"),
    ("gpl-2", "spdx", "{SPDX}gpl 2 0"),
    ("gpl-3", "spdx", "{SPDX}gpl 3 0"),
    ("isc", "spdx", "{SPDX}isc"),
    ("lgpl-2", "spdx", "{SPDX}lgpl 2 0"),
    ("lgpl-2.1", "spdx", "{SPDX}lgpl 2 1"),
    ("lgpl-3", "spdx", "{SPDX}lgpl 3 0"),
    ("mit", "spdx", "{SPDX}mit"),
    ("mit-0", "spdx", "{SPDX}mit 0"),
    ("mpl-1.1", "spdx", "{SPDX}mpl 1 1"),
    ("mpl-2", "spdx", "{SPDX}mpl 2 0"),
    ("ncsa", "spdx", "{SPDX}ncsa"),
    ("ofl", "spdx", "{SPDX}ofl 1 [01]"),
    ("postgresql", "spdx", "{SPDX}postgresql"),
    ("psf", "spdx", "{SPDX}(psf|python) 2 0"),
    ("unlicense", "spdx", "{SPDX}unlicense"),
    ("upl-1", "spdx", "{SPDX}upl 1 0"),
    ("zlib", "spdx", "{SPDX}zlib"),
]

# Excerpts from the license texts.
LICENSE_TEXT_PATTERNS = [
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    ("agpl-3", "affero", "gnu affero {GPL} version 3 19 november 2007"),
    ("agpl-3", "remote", "remote network interaction use with the gnu {GPL}"),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    ("apache-2", "apache", "apache {LICENSE} version 2 0 january 2004"),
    (
        "apache-2",
        "asf",
        "{LICENSED} to the apache software foundation asf under one or more contributor",
    ),
    (
        "artistic-1",
        "semblance",
        "copyright holder maintains some semblance of artistic control",
    ),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    (
        "boost-1",
        "organization",
        "to any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "bsd-2-clause",
        "redistribution",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "redistribution and use in source and binary forms ([^ ]+ ){0,150}?endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "redistribution and use in source and binary forms ([^ ]+ ){0,120}?all advertising materials mentioning"
        "( ([^ ]+ ){0,80}?endorse or promote)?",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "epl-1",
        "eclipse",
        "accompanying program is provided under the terms of this eclipse public {LICENSE}",
    ),
    (
        "fsf-all-permissive",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("gfdl", "invariant", "with no invariant sections (with )?no front cover texts"),
    ("gpl-1", "1989", "gnu {GPL} version 1 february 1989"),
    ("gpl-2", "1991", "gnu {GPL} version 2 june 1991"),
    ("gpl-3", "2007", "gnu {GPL} version 3 29 june 2007"),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "hereby",
        "this software for any purpose with or without fee is hereby granted provided",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("lgpl-2", "1991", "gnu library {GPL} version 2 june 1991"),
    ("lgpl-2.1", "1999", "gnu lesser {GPL} version 2 1 february 1999"),
    ("lgpl-3", "2007", "gnu lesser {GPL} version 3 29 june 2007"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mpl-1.1",
        "mozilla",
        "contents of this file are subject to the mozilla public {LICENSE} version 1 1",
    ),
    (
        "mpl-2",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public {LICENSE}",
    ),
    (
        "ncsa",
        "hereby",
        "permission is hereby granted free of charge {GAP}{GAP}to deal with the software without",
    ),
    (
        "ofl",
        "font",
        "this font software is {LICENSED} under the sil open font {LICENSE}",
    ),
    (
        "openssl",
        "openssl",
        "software developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "psf",
        "psf",
        "this {LICENSE} agreement is between the python software foundation psf",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

# License URLs.
URL_PATTERNS = [
    ("agpl-3", "agpl", "gnu org licenses agpl( 3 0)?"),
    ("apache-2", "apache", "apache org licenses {LICENSE} 2 0"),
    ("apache-2", "opensource", "{OSI} apache 2 0"),
    ("artistic-2", "perlfoundation", "perlfoundation org artistic {LICENSE} 2 ?0"),
    ("boost-1", "boost", "boost org {LICENSE} 1 0"),
    ("bsd-2-clause", "opensource", "{OSI} bsd 2 clause"),
    ("bsd-3-clause", "opensource", "{OSI} bsd 3 clause"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (2 0|v20)"),
    ("gfdl", "fdl", "gnu org (licenses|copyleft) fdl"),
    ("gpl", "gpl", "gnu org (licenses|copyleft) gpl"),
    ("gpl-2", "gpl", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3", "gpl", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", "{OSI} isc"),
    ("lgpl", "lgpl lesser", "gnu org (licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3", "lgpl", "gnu org licenses lgpl 3 0"),
    ("mit", "mit", "{OSI} mit|mit {LICENSE} org"),
    ("mpl-2", "mozilla", "mozilla org (en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government {LICENSE}",
    ),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
]

# Full license names and "licensed under" statements. When matches are nested, the longer one takes precedence.
STATEMENT_PATTERNS = [
    ("0bsd", "0bsd zero", "0bsd|(zero clause bsd|bsd zero clause)( {LICENSE})?"),
    ("afl-3", "academic", "academic free {LICENSE}"),
    ("agpl-3", "affero", "({UNDER})?(gnu )?affero ({GPL}|gpl)( {FSF}{V}3)?"),
    ("agpl-3", "agpl agplv3 agpl3", "({UNDER})?(gnu )?agpl{AT}3|{UNDER}(gnu )?agpl"),
    ("apache", "apache", "{UNDER}apache (software )?{LICENSE}"),
    ("apache-1.1", "apache", "({UNDER})?apache (software )?{LICENSE} {V}1 1"),
    ("apache-2", "apache", "({UNDER})?apache (software )?{LICENSE} {V}2"),
    ("apache-2", "apache apache2 apachev2", "({UNDER}|{LICENSE} )apache{AT}2"),
    ("apache-2", "apache apache2 apachev2", "apache{AT}2( 0)? ({LICENSE}|{LICENSED})"),
    (
        "apache-2",
        "apache",
        "apache lizenz {V}2|(licencia|licenza|licença) (de )?apache (versión |versione )?{V}2",
    ),
    ("apsl", "apple", "apple public source {LICENSE}"),
    ("artistic-1", "perl", "under the same terms as (the )?perl( 5)?( itself)?"),
    ("artistic-2", "artistic", "artistic {LICENSE} {V}2"),
    ("beerware", "beer beerware", "beer ?ware {LICENSE}"),
    ("blueoak-1", "oak", "blue oak model {LICENSE}"),
    ("boost-1", "boost", "boost software {LICENSE}"),
    ("bsd", "bsd", "{UNDER}bsd"),
    (
        "bsd-2-clause",
        "bsd",
        "({UNDER})?(bsd (2|two) clause|((2|two) clause|simplified) bsd)",
    ),
    ("bsd-2-clause", "freebsd", "freebsd {LICENSE}"),
    ("bsd-3-clause", "bsd", "({UNDER})?(bsd (3|three) clause|(3|three) clause bsd)"),
    ("bsd-3-clause", "bsd", "(new|modified|revised) bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        "({UNDER})?(bsd (4|four) clause|(4|four) clause bsd|original bsd {LICENSE})",
    ),
    ("busl-1.1", "business", "business source {LICENSE}"),
    ("cc-by", "cc commons", "{UNDER}{CC} {BY}|creative commons {BY}"),
    ("cc-by", "cc", "cc by ([1-4] [05]|{LICENSE})|{LICENSE} cc by"),
    ("cc-by", "namensnennung", "creative commons (lizenz )?namensnennung"),
    (
        "cc-by",
        "reconocimiento atribución",
        "creative commons (reconocimiento|atribución)",
    ),
    ("cc-by-nc", "cc commons", "({UNDER}|{LICENSE} )?{CC} {BY} {NC}"),
    ("cc-by-nc", "attribution", "attribution {NC} [1-4] [05]"),
    (
        "cc-by-nc",
        "namensnennung",
        "(creative commons (lizenz )?)?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "({LICENSE} )?(creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-nc",
        "reconocimiento atribución",
        "(creative commons )?(reconocimiento|atribución) no ?comercial",
    ),
    (
        "cc-by-nc-nd",
        "cc commons",
        "({UNDER}|{LICENSE} )?{CC} {BY} ({NC} {ND}|{ND} {NC})",
    ),
    ("cc-by-nc-nd", "attribution", "attribution {NC} {ND}"),
    (
        "cc-by-nc-sa",
        "cc commons",
        "({UNDER}|{LICENSE} )?{CC} {BY} ({NC} {SA}|{SA} {NC})",
    ),
    ("cc-by-nc-sa", "attribution", "attribution {NC} {SA}"),
    ("cc-by-nd", "cc commons", "({UNDER}|{LICENSE} )?{CC} {BY} {ND}"),
    ("cc-by-nd", "attribution", "attribution {ND} [1-4] [05]"),
    ("cc-by-sa", "cc commons", "({UNDER}|{LICENSE} )?{CC} {BY} {SA}"),
    ("cc-by-sa", "attribution", "attribution {SA} [1-4] [05]"),
    (
        "cc-by-sa",
        "namensnennung",
        "(creative commons (lizenz )?)?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "partage",
        "({LICENSE} )?(creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-sa",
        "reconocimiento atribución",
        "(creative commons )?(reconocimiento|atribución) compartir ?igual",
    ),
    (
        "cc0",
        "cc0 zero",
        "({UNDER}|{LICENSE} )cc0|cc0 1 0( universal)?( public domain dedication)?|{CC} zero",
    ),
    ("cddl", "distribution", "common development and distribution {LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        "(community data {LICENSE} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", "(community data {LICENSE} agreement|cdla) sharing"),
    ("cecill", "cecill", "{LICENSE} cecill|cecill ([bc] )?(free software )?{LICENSE}"),
    ("commons-clause", "clause", "commons clause {LICENSE} condition"),
    ("cpal", "attribution", "common public attribution {LICENSE}"),
    ("cpl", "common", "common public {LICENSE}"),
    ("cpol", "cpol project", "code project open {LICENSE}|{UNDER}cpol"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl-2", "educational", "educational community {LICENSE}"),
    ("edl-1", "eclipse", "eclipse distribution {LICENSE}"),
    ("elastic-2", "elastic", "elastic {LICENSE} {V}2|{UNDER}elastic {LICENSE}"),
    ("epl", "eclipse", "eclipse public {LICENSE}"),
    ("epl-1", "eclipse epl", "(eclipse public {LICENSE}|epl) {V}1 0"),
    ("epl-2", "eclipse epl", "(eclipse public {LICENSE}|epl) {V}2 0"),
    ("etalab", "ouverte etalab", "{LICENSE} (ouverte|etalab)"),
    (
        "eupl",
        "european eupl",
        "european union public {LICENSE}|{UNDER}eupl|eupl {V}1 [012]",
    ),
    ("fsl", "functional", "functional source {LICENSE}"),
    ("gfdl", "documentation gfdl", "gnu free documentation {LICENSE}|{UNDER}gfdl"),
    ("gfdl", "dokumentation", "gnu lizenz für freie dokumentation"),
    ("gpl", "general gpl gnu", "{UNDER}(gnu )?({GPL}|gpl|gnu public {LICENSE})"),
    (
        "gpl",
        "générale pública",
        "{LICENSE} publique générale gnu|licencia pública general (de )?gnu",
    ),
    ("gpl-1", "general", "({UNDER})?(gnu )?{GPL} {FSF}{V}1"),
    (
        "gpl-2",
        "general",
        "({UNDER})?(gnu )?{GPL} (gpl )?{FSF}{V}2|version 2 of the gnu {GPL}",
    ),
    ("gpl-2", "gpl gplv2 gpl2", "({UNDER})?(gnu )?gpl{AT}2"),
    (
        "gpl-3",
        "general",
        "({UNDER})?(gnu )?{GPL} (gpl )?{FSF}{V}3|version 3 of the gnu {GPL}",
    ),
    ("gpl-3", "gpl gplv3 gpl3", "({UNDER})?(gnu )?gpl{AT}3"),
    ("hippocratic", "hippocratic", "hippocratic {LICENSE}"),
    ("ipl", "ibm", "ibm public {LICENSE}"),
    ("isc", "isc", "{UNDER}isc {LICENSE}|{LICENSE} isc"),
    ("lal", "art", "free art {LICENSE}|{LICENSE} art libre"),
    ("lgpl", "lesser library", "({UNDER})?(gnu )?(lesser|library) (gnu )?({GPL}|gpl)"),
    ("lgpl", "lgpl", "{UNDER}(gnu )?lgpl"),
    (
        "lgpl-2",
        "lesser library",
        "({UNDER})?(gnu )?(lesser|library) (gnu )?({GPL}|gpl) {FSF}{V}2",
    ),
    ("lgpl-2", "lgpl lgplv2 lgpl2", "({UNDER})?(gnu )?lgpl{AT}2"),
    (
        "lgpl-2.1",
        "lesser",
        "({UNDER})?(gnu )?lesser (gnu )?({GPL}|gpl) (lgpl )?{FSF}{V}2 1",
    ),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", "({UNDER})?(gnu )?lgpl{AT}2 1"),
    (
        "lgpl-3",
        "lesser",
        "({UNDER})?(gnu )?lesser (gnu )?({GPL}|gpl) (lgpl )?{FSF}{V}3",
    ),
    ("lgpl-3", "lgpl lgplv3 lgpl3", "({UNDER})?(gnu )?lgpl{AT}3"),
    ("lppl", "latex", "latex project public {LICENSE}"),
    (
        "mit",
        "mit expat x11",
        "{UNDER}(mit|expat|x11)( x11| expat| style| open source)? {LICENSE}",
    ),
    (
        "mit",
        "mit",
        "({LICENSED}|released|distributed|available) {UNDER}mit|mit {LICENSED}|the mit {LICENSE} mit",
    ),
    (
        "mit",
        "lizenz licence licencia",
        "unter der mit lizenz|sous (la )?licence mit|bajo (la )?licencia mit",
    ),
    ("mit-0", "attribution 0", "({UNDER})?mit (no attribution|0 {LICENSE})"),
    ("mpl", "mozilla", "mozilla public {LICENSE}"),
    ("mpl-1.1", "mozilla mpl", "(mozilla public {LICENSE}|mpl) {V}1 1"),
    ("mpl-2", "mozilla mpl mpl2 mplv2", "(mozilla public {LICENSE} {V}|mpl{AT})2"),
    ("ms-pl", "microsoft", "microsoft public {LICENSE}"),
    ("ms-rl", "reciprocal", "microsoft reciprocal {LICENSE}"),
    ("mulan", "mulan", "mulan (psl|permissive software {LICENSE})"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", "illinois ncsa open source {LICENSE}"),
    ("odbl", "database odbl", "open database {LICENSE}|{UNDER}odbl"),
    (
        "odc-by",
        "commons odc",
        "open data commons attribution {LICENSE}|{UNDER}odc by|odc by 1 0",
    ),
    ("ofl", "font", "(sil )?open font {LICENSE}"),
    ("ogl-canada", "canada", "open government {LICENSE} canada"),
    ("ogl-uk", "government", "open government {LICENSE}"),
    ("open-game", "game", "open game {LICENSE}"),
    ("open-publication", "publication", "open publication {LICENSE}"),
    ("openrail", "rail openrail", "(creativeml|bigscience|bigcode) open ?rail( m)?"),
    ("openssl", "openssl", "{UNDER}openssl {LICENSE}"),
    ("osl", "software", "open software {LICENSE} {V}[123]"),
    ("pddl", "dedication", "public domain dedication (and )?{LICENSE}"),
    ("php", "php", "version 3 01? of the php {LICENSE}|{UNDER}php {LICENSE}"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("postgresql", "postgresql", "{UNDER}postgresql {LICENSE}"),
    ("psf", "python psf", "python software foundation {LICENSE}|{UNDER}psf {LICENSE}"),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated|put) (it |this work )?(in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (work|file|code|text|image|software|book) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "(werk|text|bild|datei) ist gemeinfrei"),
    ("qpl", "q", "q public {LICENSE}"),
    ("ruby", "ruby", "{UNDER}ruby {LICENSE}|under the same terms as ruby"),
    ("sleepycat", "sleepycat", "sleepycat (public )?{LICENSE}"),
    ("sspl", "side sspl", "server side public {LICENSE}|{UNDER}sspl"),
    ("unicode", "unicode", "unicode (inc {LICENSE} agreement|{LICENSE} {V}3)"),
    ("unlicense", "unlicense", "({UNDER}|{LICENSE} )unlicense"),
    ("upl-1", "permissive", "universal permissive {LICENSE}"),
    (
        "us-government",
        "government",
        "is a work of the (united states|u s|us) (federal )?government",
    ),
    ("vim", "vim", "{UNDER}vim {LICENSE}|under the same terms as vim"),
    ("w3c", "w3c", "w3c (software|document) (notice and |and document )?{LICENSE}"),
    (
        "wtfpl",
        "wtfpl want",
        "{UNDER}wtfpl|do what the [^ ]+ you want to public {LICENSE}",
    ),
    ("zlib", "zlib", "zlib (libpng )?{LICENSE}"),
    ("zpl", "zope", "zope public {LICENSE}"),
]

# Reserved rights and usage restrictions.
RESTRICTION_PATTERNS = [
    ("all-rights-reserved", "reserved", "all rights (are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (les )?droits r[éÉe]serv[éÉe]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("eula", "agreement", "{UNDER}(this )?end user {LICENSE} agreement"),
    (
        "no-ai-training",
        "train training",
        "(may|must|shall) not be used (to train|for training) {GAP}(ai|models?)",
    ),
    ("no-ai-training", "mining", "(reserves?|reserved) {GAP}text and data mining"),
    ("no-redistribution", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "no-redistribution",
        "redistributed",
        "may not be (published broadcast rewritten or )?redistributed",
    ),
    (
        "no-redistribution",
        "prohibited",
        "unauthori[sz]ed (copying|reproduction|distribution) {GAP}prohibited",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (personal (and )?)?non ?commercial (use|purposes) only",
    ),
    ("non-commercial", "commercial", "not (be used )?for commercial (use|purposes)"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "research-only",
        "research",
        "for (academic |non commercial )?research (use|purposes) only",
    ),
]

# Ambiguous mentions that may either grant a license or only refer to one.
MENTION_PATTERNS = [
    ("agpl-3", "agpl", "agpl"),
    ("apache", "apache", "apache (software )?{LICENSE}"),
    ("bsd", "bsd", "bsd (style )?({LICENSE}|{LICENSED})"),
    ("cc0", "cc0", "cc0"),
    ("cddl", "cddl", "cddl"),
    ("copyright", "copyright", "copyright (c |© ?)?(19|20)[0-9][0-9]"),
    (
        "creative-commons",
        "commons",
        "creative commons ({LICENSE}|lizenz)|({LICENSE}|licencia) creative commons",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
    ("gfdl", "gfdl", "gfdl"),
    (
        "gpl",
        "general gpl",
        "(gnu )?{GPL}|gnu gpl|gpl ({LICENSE}|{LICENSED})|{LICENSE} gpl",
    ),
    ("isc", "isc", "isc {LICENSE}"),
    ("lgpl", "lgpl", "lgpl"),
    ("mit", "mit", "mit {LICENSE}|license mit"),
    ("odbl", "odbl", "odbl"),
    ("public-domain", "domain", "in the public domain"),
    ("wtfpl", "wtfpl", "wtfpl"),
]

# (confidence, patterns) pairs. The confidence is also the group's priority.
RULE_GROUPS = [
    (math.inf, EXCLUSION_PATTERNS),
    (1.0, SPDX_PATTERNS),
    (0.98, LICENSE_TEXT_PATTERNS),
    (0.95, URL_PATTERNS),
    (0.9, STATEMENT_PATTERNS),
    (0.8, RESTRICTION_PATTERNS),
    (0.5, MENTION_PATTERNS),
]


@dataclass(frozen=True)
class Rule:
    """A license detection rule, prioritized by ``confidence``. A rule without a label only suppresses other matches."""

    label: str | None
    keywords: frozenset[str]
    expression: str
    confidence: float


def _expand_fragments(expression: str) -> str:
    return re.sub(
        r"\{([A-Z]+)\}",
        lambda match: _expand_fragments(REGEX_FRAGMENTS[match[1]]),
        expression,
    )


RULES = tuple(
    Rule(label, frozenset(keywords.split()), _expand_fragments(expression), confidence)
    for confidence, group in RULE_GROUPS
    for label, keywords, expression in group
)
