"""Signature rules for license detection, in descending priority order.

Each rule is a line of the form ``label ; keywords ; pattern``. The pattern is a regular expression
over whole lowercase words separated by single spaces, so "Apache-2.0" becomes ``apache 2 0`` and
``\\S+`` matches any word. A rule runs only on texts that contain one of its keywords, so every match
must include one. The label ``-`` marks a non-license phrase that only suppresses matches inside it.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A pattern that detects the license ``label`` with a ``confidence`` from 0 to 1."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "VERSION": "(?:version |ver |v |v)?",
    "GRANTED": "(?:licen[sc]ed|released|distributed|available|published|provided|offered) under",
    "LATER": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "FSF": "(?:as published by the free software foundation )?(?:either )?",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:s|atives|ative works)",
    "SA": "share ?alike",
}


def parse_rules(table: str, confidence: float) -> tuple[Rule, ...]:
    """Parse ``label ; keywords ; pattern`` lines into rules, expanding uppercase macros."""
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = (part.strip() for part in line.split(";"))
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        rule_label = None if label == "-" else label
        rules.append(Rule(rule_label, tuple(keywords.split()), pattern, confidence))
    return tuple(rules)


_NO_LICENSE = r"""
- ; gpl lgpl agpl ; (?:not|never|no longer) GRANTED (?:the )?(?:gnu )?[al]?gpl
- ; mit bsd apache ; (?:not|never|no longer) GRANTED (?:the |an? )?(?:mit|bsd|apache)(?: LICENSE)?
- ; domain ; not (?:yet )?in the public domain
- ; domain ; public domain name(?:s| system)?
- ; cc ; cc by (?:e ?mail|mistake|default|accident)
- ; copyright ; copyright (?:act|law|office|directive)(?: of)? \d{4}
"""

_SPDX_TAGS_AND_URLS = r"""
mit-0 ; spdx ; spdx license identifier mit 0
mit ; spdx ; spdx license identifier mit
isc ; spdx ; spdx license identifier isc
zlib ; spdx ; spdx license identifier zlib
x11 ; spdx ; spdx license identifier x11
ncsa ; spdx ; spdx license identifier ncsa
postgresql ; spdx ; spdx license identifier postgresql
bsl-1.0 ; spdx ; spdx license identifier bsl 1 0
python-2.0 ; spdx ; spdx license identifier (?:python|psf) 2 0
proprietary ; spdx ; spdx license identifier licenseref (?:proprietary|commercial)
cc-by-nc-nd ; creativecommons ; creativecommons org licenses by (?:nc nd|nd nc)
cc-by-nc-sa ; creativecommons ; creativecommons org licenses by nc sa
cc-by-nc ; creativecommons ; creativecommons org licenses by nc
cc-by-nd ; creativecommons ; creativecommons org licenses by nd
cc-by-sa ; creativecommons ; creativecommons org licenses by sa
cc-by ; creativecommons ; creativecommons org licenses by
cc0 ; creativecommons ; creativecommons org publicdomain zero
public-domain ; creativecommons ; creativecommons org (?:publicdomain mark|licenses publicdomain)
apache-2.0 ; apache ; apache org licenses license 2 0
agpl ; gnu ; gnu org licenses agpl
lgpl ; gnu ; gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)
gpl ; gnu ; gnu org (?:licenses (?:old licenses )?|copyleft )gpl
gfdl ; gnu ; gnu org (?:licenses|copyleft) fdl
mit ; opensource ; opensource org licenses? mit
mpl-2.0 ; mozilla ; mozilla org (?:en us )?mpl 2 0
epl-2.0 ; eclipse ; eclipse org legal epl (?:2 0|v20)
epl-1.0 ; eclipse ; eclipse org legal epl v10
bsl-1.0 ; boost ; boost org license 1 0 txt
odbl ; opendatacommons ; opendatacommons org licenses odbl
odc-by ; opendatacommons ; opendatacommons org licenses by
ofl ; sil openfontlicense ; scripts sil org ofl|openfontlicense org
"""

_LICENSE_TEXTS = r"""
bsl-1.0 ; obtaining ; free of charge to any person or organi[sz]ation obtaining a copy
ofl ; font ; (?:permission is hereby granted (?:\S+ ){6})?obtaining a copy of the font software
mit ; hereby ; permission is hereby granted free of charge to any person obtaining a copy
mit ; portions ; shall be included in all copies or substantial portions of the software
isc ; fee ; distribute this software for any purpose with or without fee is hereby granted
hpnd ; fee ; software and its documentation for any purpose (?:and )?without fee is hereby granted
bsd-4-clause ; advertising ; all advertising materials mentioning features or use of this software
bsd-3-clause ; endorse ; be used to endorse or promote products derived from this software
bsd ; redistribution ; redistribution and use in source and binary forms
zlib ; misrepresented ; the origin of this software must not be misrepresented
apache-2.0 ; compliance ; you may not use this file except in compliance with the LICENSE
apache-2.0 ; asf ; licensed to the apache software foundation asf under one or more
mpl-2.0 ; mpl ; if a copy of the mpl was not distributed with this file
unlicense ; unencumbered ; free and unencumbered software released into the public domain
beerware ; beer ; you think this stuff is worth it you can buy (?:me|us) a beer
json ; evil ; the software shall be used for good not evil
fsfap ; royalty ; with or without modification are permitted in any medium without royalty
fsful ; unlimited ; gives unlimited permission to copy (?:and or )?distribute
artistic ; perl ; under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself
blessing ; blessing ; in place of a legal notice here is a blessing
cc0 ; waived ; waived all copyright and related or neighbou?ring rights
gfdl ; invariant ; with no invariant sections
postgresql ; fee ; for any purpose without fee and without a written agreement is hereby granted
"""

_VERSIONS = r"""
agpl-3.0-or-later ; affero ; affero general public LICENSE FSFVERSION3(?: 0)?(?: of the LICENSE)? LATER
agpl-3.0-or-later ; agpl agplv3 agpl3 ; (?:agpl VERSION3|agplv?3)(?: 0)? LATER
agpl-3.0 ; affero ; affero (?:general public LICENSE|gpl) FSFVERSION3
agpl-3.0 ; agpl agplv3 agpl3 ; (?:gnu org licenses )?agpl VERSION3|agplv?3
agpl-1.0 ; affero agpl ; (?:affero general public LICENSE|agpl) VERSION1
lgpl-3.0-or-later ; lesser ; lesser general public LICENSE FSFVERSION3(?: 0)?(?: of the LICENSE)? LATER
lgpl-2.1-or-later ; lesser ; lesser general public LICENSE FSFVERSION2 1(?: of the LICENSE)? LATER
lgpl-3.0-or-later ; lgpl lgplv3 ; (?:lgpl VERSION3|lgplv3)(?: 0)? LATER
lgpl-2.1-or-later ; lgpl lgplv2 ; (?:lgpl VERSION2|lgplv2) 1 LATER
lgpl-3.0 ; lesser ; lesser (?:general public LICENSE|gpl) FSFVERSION3
lgpl-2.1 ; lesser ; lesser (?:general public LICENSE|gpl) FSFVERSION2 1
lgpl-2.0 ; library lesser ; (?:library|lesser) general public LICENSE FSFVERSION2
lgpl-3.0 ; lgpl lgplv3 lgpl3 ; (?:gnu org licenses )?lgpl VERSION3|lgplv?3
lgpl-2.1 ; lgpl lgplv2 lgpl2 ; (?:lgpl VERSION2|lgplv?2) 1
lgpl-2.0 ; lgpl lgplv2 lgpl2 ; lgpl VERSION2|lgplv?2
gpl-3.0-or-later ; general ; general public LICENSE FSFVERSION3(?: 0)?(?: of the LICENSE)? LATER
gpl-2.0-or-later ; general ; general public LICENSE FSFVERSION2(?: 0)?(?: of the LICENSE)? LATER
gpl-3.0-or-later ; gpl gplv3 gpl3 ; (?:gpl VERSION3|gplv?3)(?: 0)? LATER
gpl-2.0-or-later ; gpl gplv2 gpl2 ; (?:gpl VERSION2|gplv?2)(?: 0)? LATER
gpl-3.0 ; license licence ; general public LICENSE FSFVERSION3
gpl-2.0 ; license licence ; general public LICENSE FSFVERSION2
gpl-1.0 ; license licence ; general public LICENSE FSFVERSION1
gpl-3.0 ; gnu ; version 3 of the gnu general public LICENSE
gpl-2.0 ; gnu ; version 2 of the gnu general public LICENSE
gpl-3.0 ; gpl gplv3 gpl3 ; (?:gnu org licenses )?gpl VERSION3|gplv?3
gpl-2.0 ; gpl gplv2 gpl2 ; (?:gnu org licenses (?:old licenses )?)?gpl VERSION2|gplv?2
gfdl-1.3 ; documentation gfdl ; (?:free documentation LICENSE|gfdl) VERSION1 3
gfdl-1.2 ; documentation gfdl ; (?:free documentation LICENSE|gfdl) VERSION1 2
gfdl-1.1 ; documentation gfdl ; (?:free documentation LICENSE|gfdl) VERSION1 1
apache-2.0 ; apache ; apache (?:software |public )?LICENSE VERSION2
apache-2.0 ; apache ; apache VERSION2 (?:0(?! \d)|LICENSE)
apache-1.1 ; apache ; apache (?:software )?LICENSE VERSION1 1
apache-1.0 ; apache ; apache (?:software )?LICENSE VERSION1 0
mpl-2.0 ; mozilla mpl ; (?:mozilla public LICENSE|mpl) VERSION2
mpl-1.1 ; mozilla mpl ; (?:mozilla public LICENSE|mpl) VERSION1 1
mpl-1.0 ; mozilla mpl ; (?:mozilla public LICENSE|mpl) VERSION1 0
epl-2.0 ; eclipse epl ; (?:eclipse public LICENSE|epl) VERSION2 0
epl-1.0 ; eclipse epl ; (?:eclipse public LICENSE|epl) VERSION1 0
eupl-1.2 ; european eupl ; (?:european union public LICENSE|eupl) VERSION1 2
eupl-1.1 ; european eupl ; (?:european union public LICENSE|eupl) VERSION1 1
cddl-1.1 ; distribution cddl ; (?:development and distribution LICENSE|cddl) VERSION1 1
cddl-1.0 ; distribution cddl ; (?:development and distribution LICENSE|cddl) VERSION1 0
artistic-2.0 ; artistic ; artistic (?:LICENSE )?VERSION2 0
artistic-1.0 ; artistic ; artistic (?:LICENSE )?VERSION1 0
afl-3.0 ; academic afl ; (?:academic free LICENSE|afl) VERSION3 0
afl-2.1 ; academic afl ; (?:academic free LICENSE|afl) VERSION2 1
osl-3.0 ; software osl ; (?:open software LICENSE|osl) VERSION3 0
ecl-2.0 ; educational ecl ; (?:educational community LICENSE|ecl) VERSION2 0
lppl-1.3 ; latex lppl ; (?:latex project public LICENSE|lppl) (?:either )?VERSION1 3[abc]?
ofl-1.1 ; font ofl ; (?:open font LICENSE|ofl) VERSION1 1
zpl-2.1 ; zope zpl ; (?:zope public LICENSE|zpl) VERSION2 1
cecill-2 ; cecill ; cecill (?:LICENSE )?VERSION2
cecill-b ; cecill ; cecill b
cecill-c ; cecill ; cecill c
busl-1.1 ; business busl ; (?:business source LICENSE|busl) VERSION1 1
elastic-2.0 ; elastic elv2 ; elastic LICENSE VERSION2|elv2
mulanpsl-2.0 ; mulan mulanpsl ; mulan(?: permissive software LICENSE| ?psl) VERSION2
php-3.01 ; php ; php LICENSE VERSION3 01|version 3 01 of the php LICENSE
bsd-4-clause ; bsd ; bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LICENSE
bsd-3-clause-clear ; bsd ; bsd 3 clause clear|clear bsd LICENSE
bsd-3-clause ; bsd ; bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause ; bsd ; (?:new|modified|revised) bsd LICENSE
bsd-2-clause-patent ; bsd ; bsd 2 clause (?:plus )?patent
bsd-2-clause ; bsd ; bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause ; bsd freebsd ; (?:simplified bsd|freebsd) LICENSE
0bsd ; bsd 0bsd ; 0bsd|bsd zero clause|zero clause bsd
mit-0 ; mit ; mit no attribution|mit 0 LICENSE
cc-by-nc-nd ; cc ; cc by (?:nc nd|nd nc)
cc-by-nc-sa ; cc ; cc by (?:nc sa|sa nc)
cc-by-nc ; cc ; cc by nc
cc-by-nd ; cc ; cc by nd
cc-by-sa ; cc ; cc by sa
cc-by-nc-nd ; attribution ; (?:creative commons )?attribution NC ND
cc-by-nc-sa ; attribution ; (?:creative commons )?attribution NC SA
cc-by-nc ; attribution ; (?:creative commons )?attribution NC
cc-by-nd ; attribution ; (?:creative commons )?attribution ND
cc-by-sa ; attribution ; (?:creative commons )?attribution SA
cc-by ; attribution ; creative commons attribution|attribution \d \d (?:international|unported|generic)
cc-by ; cc ; cc by [1-4] [05]
cc0 ; cc0 cc commons ; cc0|(?:cc|creative commons) zero
cc-by-nc-nd ; namensnennung ; namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa ; namensnennung ; namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc ; namensnennung ; namensnennung nicht ?kommerziell
cc-by-nd ; namensnennung ; namensnennung keine ?bearbeitung(?:en)?
cc-by-sa ; namensnennung ; namensnennung weitergabe unter gleichen bedingungen
cc-by ; namensnennung ; creative commons (?:lizenz )?namensnennung
cc-by-nc-nd ; commerciale ; (?:creative commons )?attribution pas d(?:’| )utilisation commerciale pas de modifications?
cc-by-nc ; commerciale ; (?:creative commons )?attribution pas d(?:’| )utilisation commerciale
cc-by-nd ; attribution ; (?:creative commons )?attribution pas de modifications?
cc-by-sa ; partage ; (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc-nd ; atribución reconocimiento ; (?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?)?derivadas?
cc-by-nc-sa ; atribución reconocimiento ; (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc ; atribución reconocimiento ; (?:atribución|reconocimiento) no ?comercial
cc-by-sa ; atribución reconocimiento ; (?:atribución|reconocimiento) compartir ?igual
cc-by ; atribución reconocimiento ; creative commons (?:atribución|reconocimiento)
"""

_NAMES = r"""
agpl ; affero ; affero (?:general public LICENSE|gpl)
lgpl ; lesser library ; (?:lesser|library) (?:gnu )?(?:general public LICENSE|gpl)
ngpl ; nethack ; nethack general public LICENSE
gpl ; gnu ; gnu (?:(?:general )?public LICENSE|gpl)
gpl ; générale ; licence publique générale
gpl ; licencia ; licencia pública general
gfdl ; documentation gfdl fdl ; free documentation LICENSE|gfdl|gnu fdl
classpath-exception ; classpath ; classpath exception
gcc-exception ; gcc ; gcc runtime library exception
llvm-exception ; llvm ; llvm exceptions?
apache ; apache ; apache (?:software )?LICENSEd?
mit ; mit expat ; (?:mit|expat) (?:style )?LICENSEd?
mit ; mit ; GRANTED (?:the )?mit(?: LICENSE)?|(?:LICENSE|licencia) mit|der mit lizenz
x11 ; x11 ; x11 LICENSE
isc ; isc ; isc LICENSEd?|LICENSE isc
bsd ; bsd ; bsd (?:style |like )?LICENSEd?|LICENSE bsd
mpl ; mozilla ; mozilla public LICENSE
npl ; netscape ; netscape public LICENSE
epl ; eclipse ; eclipse public LICENSE
edl ; eclipse ; eclipse distribution LICENSE
eupl ; european eupl ; european union public LICENSE|eupl
cddl ; distribution cddl ; common development and distribution LICENSE|cddl LICENSE
cpal ; attribution ; common public attribution LICENSE
cpl ; license licence ; common public LICENSE
ipl ; ibm ; ibm public LICENSE
apsl ; apple ; apple public source LICENSE
ms-pl ; microsoft ; microsoft (?:public|permissive) LICENSE
ms-rl ; microsoft ; microsoft reciprocal LICENSE
artistic ; artistic ; (?:perl|clarified|GRANTED the) artistic LICENSE
afl ; academic ; academic free LICENSE
osl ; license licence ; open software LICENSE
bsl-1.0 ; boost ; boost software LICENSE
zlib ; zlib ; zlib (?:libpng )?LICENSE
libpng ; libpng ; libpng LICENSE
curl ; curl ; curl LICENSE
openssl ; openssl ssleay ; (?:openssl|ssleay) LICENSE
openldap ; openldap ; openldap public LICENSE
postgresql ; postgresql ; postgresql LICENSE
python-2.0 ; python psf ; (?:python software foundation|psf) LICENSE
php ; php ; php LICENSE
ruby ; ruby ; ruby (?:s )?LICENSE
vim ; vim ; vim LICENSE
ncsa ; ncsa ; ncsa (?:open source )?LICENSE
upl ; permissive ; universal permissive LICENSE
qpl ; license licence ; q public LICENSE
rpl ; reciprocal ; reciprocal public LICENSE
sleepycat ; sleepycat ; sleepycat (?:public )?LICENSE
nasa ; nasa ; nasa open source agreement
w3c ; w3c ; w3c (?:software|document)(?: and document)?(?: notice and)? LICENSE
unicode ; unicode ; unicode (?:inc )?LICENSE
lppl ; latex lppl ; latex project public LICENSE|lppl
ofl ; font ; open font LICENSE
ufl ; ubuntu ; ubuntu font LICENSE
cecill ; cecill ; cecill
blueoak ; oak ; blue oak model LICENSE
unlicense ; unlicense ; the unlicense|unlicense org|identifier unlicense
wtfpl ; wtfpl ; wtfpl
beerware ; beer beerware ; beer ?ware LICENSE
cern-ohl ; cern ; cern (?:open hardware LICENSE|ohl)
solderpad ; solderpad ; solderpad hardware LICENSE
odbl ; database odbl ; open database LICENSE|odbl
odc-by ; commons odc ; open data commons attribution|odc by
pddl ; dedication ; public domain dedication (?:and )?LICENSE
cdla-permissive ; permissive ; (?:community data LICENSE agreement|cdla) permissive
cdla-sharing ; sharing ; (?:community data LICENSE agreement|cdla) sharing
ogl ; government ; open government LICENSE
opl ; publication ; open publication LICENSE
etalab ; ouverte etalab ; licence ouverte|etalab 2 0
dl-de ; datenlizenz ; datenlizenz deutschland
free-art ; art ; free art LICENSE|licence art libre
openrail ; openrail rail ; open ?rail m|openrail
sspl ; server sspl ; server side public LICENSE|sspl
busl ; business ; business source LICENSE
fsl ; functional ; functional source LICENSE
commons-clause ; clause ; commons clause
polyform ; polyform ; polyform (?:NC|shield|strict|perimeter|small business|free trial)
hippocratic ; hippocratic ; hippocratic LICENSE
"""

_RESERVATIONS = r"""
no-ai-training ; train training ; not be used (?:to train|for training) (?:any )?(?:ai|artificial intelligence|machine learning|language models?)
no-ai-training ; mining ; (?:rights for|including those for) text and data mining
no-ai-training ; noai noimageai ; noai|noimageai
non-commercial ; commercial noncommercial ; for (?:personal (?:and |or )?)?NC (?:use|purposes) only
non-commercial ; commercial ; commercial use is (?:strictly )?(?:prohibited|forbidden|not (?:permitted|allowed))
research-only ; research academic ; for (?:research|academic) (?:use|purposes) only
proprietary ; proprietary ; proprietary and confidential|confidential and proprietary
proprietary ; unauthorized unauthorised ; unauthori[sz]ed (?:copying|reproduction|distribution) (?:\S+ ){0,8}prohibited
proprietary ; agreement ; end user LICENSE agreement
reserved ; reproduced ; no part of this \S+ may be reproduced
reserved ; rewritten ; may not be published broadcast rewritten or redistributed
reserved ; vorbehalten ; alle rechte vorbehalten
reserved ; droits ; tous droits r[ée]serv[ée]s
reserved ; derechos ; todos los derechos reservados|reservados todos los derechos
reserved ; direitos ; todos os direitos reservados
reserved ; diritti ; tutti i diritti (?:sono )?riservati
reserved ; voorbehouden ; alle rechten voorbehouden
reserved ; wszelkie ; wszelkie prawa zastrzeżone
public-domain ; domain ; (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain ; domain ; this \S+ is in the public domain|public domain mark
public-domain ; gemeinfrei ; ist gemeinfrei
public-domain ; restrictions ; no known copyright restrictions
"""

# Reports count every occurrence of these phrases, even inside a longer notice.
_BASIC_PHRASES = r"""
cc-by ; cc ; cc by
gpl ; license ; general public license
reserved ; reserved ; all rights reserved
"""

_HINTS = r"""
agpl ; agpl ; agpl
lgpl ; lgpl ; lgpl
gpl ; gpl ; gpl
cc ; commons ; creative commons
cc ; reserved ; some rights reserved
public-domain ; domain ; public domain
dual-license ; dual ; dual LICENSEd?
copyright ; copyright ; copyright (?:c |© )?(?:19|20)\d\d
copyright ; © ; © (?:19|20)\d\d
see-license-file ; file ; see (?:the )?(?:accompanying )?(?:LICENSE|copying) (?:txt |md )?file
"""

BASIC_PHRASE_RULES = parse_rules(_BASIC_PHRASES, 0.6)

RULES = (
    *parse_rules(_NO_LICENSE, 0.0),
    *parse_rules(_SPDX_TAGS_AND_URLS, 1.0),
    *parse_rules(_LICENSE_TEXTS, 0.95),
    *parse_rules(_VERSIONS, 0.9),
    *parse_rules(_NAMES, 0.8),
    *parse_rules(_RESERVATIONS, 0.7),
    *BASIC_PHRASE_RULES,
    *parse_rules(_HINTS, 0.3),
)
