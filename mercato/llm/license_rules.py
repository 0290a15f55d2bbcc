"""Rules that recognise licences in texts.

All patterns are matched against a text's words: lower case, letters and digits only, one
space in between (``Apache-2.0`` reads ``apache 2 0``), from the start of a word to the end
of one.  Each line holds a label, the keywords of which a text needs one, and a pattern.
"""

from __future__ import annotations

from typing import NamedTuple

#: Sentences of licence texts and of the notices that go with them.
NOTICES = r"""
mit | granted | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | sublicense | without limitation the rights to use copy modify merge publish distribute sublicense and or sell
mit-0 | attribution | mit no attribution
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
bsd-2-clause | binary | redistributions in binary form must reproduce the above copyright notice
bsd-2-clause | redistributions | redistributions of source code must retain the above copyright notice
bsd-3-clause | endorse | neither the name of (?:\S+ ){1,12}nor the names of its contributors may be used to endorse or promote products
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
apache-2.0 | apache | licensed under the apache license version 2 0(?: the license)?
apache-2.0 | apache | http www apache org licenses license 2 0(?: \S+)?
apache-2.0 | compliance | you may not use this file except in compliance with the license
apache-1.1 | apache | the apache software license version 1 1
gpl | gnu | under the terms of the gnu general public license
gpl-2.0-or-later | gnu | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later | gnu | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0-only | gnu | gnu general public license version 2 as published by the free software foundation
lgpl-2.1-or-later | lesser | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-3.0-or-later | lesser | gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.0-or-later | library | gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version
agpl-3.0-or-later | affero | gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl | warranty | this program is distributed in the hope that it will be useful but without any warranty
gpl | gnu | you should have received a copy of the gnu general public license
lgpl | lesser | you should have received a copy of the gnu lesser general public license
agpl | affero | you should have received a copy of the gnu affero general public license
gfdl | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
epl-1.0 | eclipse | made available under the terms of the eclipse public license v1 0
epl-2.0 | eclipse | made available under the terms of the eclipse public license(?: v)? 2 0
cddl-1.0 | cddl | subject to the terms of the common development and distribution license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | do what the fuck you want to(?: public license)?
cc0-1.0 | waived | to the extent possible under law (?:\S+ ){1,12}waived all copyright and related or neighboring rights
cc-by-4.0 | attribution | creative commons attribution 4 0 international(?: public)? license
cc-by-sa-4.0 | sharealike | creative commons attribution sharealike 4 0 international(?: public)? license
cc-by-nc-4.0 | noncommercial | creative commons attribution noncommercial 4 0 international(?: public)? license
cc-by-nd-4.0 | noderivatives | creative commons attribution noderivatives 4 0 international(?: public)? license
cc-by-nc-sa-4.0 | sharealike | creative commons attribution noncommercial sharealike 4 0 international(?: public)? license
cc-by-nc-nd-4.0 | noderivatives | creative commons attribution noncommercial noderivatives 4 0 international(?: public)? license
cc-by | creativecommons | creativecommons org licenses by(?: [1-4] \d)?
cc-by-sa | creativecommons | creativecommons org licenses by sa(?: [1-4] \d)?
cc-by-nc | creativecommons | creativecommons org licenses by nc(?: [1-4] \d)?
cc-by-nd | creativecommons | creativecommons org licenses by nd(?: [1-4] \d)?
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa(?: [1-4] \d)?
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd(?: [1-4] \d)?
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain | domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | domain | (?:this work|this text|this file|it) is in the public domain
zlib | misrepresented | the origin of this software must not be misrepresented
zlib | altered | altered source versions must be plainly marked as such
bsl-1.0 | boost | distributed under the boost software license version 1 0
artistic-2.0 | artistic | under the terms of the artistic license 2 0
perl | perl | under the same terms as perl itself
ofl-1.1 | sil | this font software is licensed under the sil open font license version 1 1
ms-pl | microsoft | this license governs use of the accompanying software
postgresql | postgresql | portions copyright c (?:\S+ ){1,6}postgresql global development group
python-2.0 | python | python software foundation license version 2
odbl-1.0 | database | made available under the open database license
odc-by-1.0 | attribution | made available under the open data commons attribution license
proprietary | reserved | all rights reserved
proprietary | confidential | confidential and proprietary
proprietary | unauthorized | unauthorized (?:copying|reproduction|distribution) of this (?:file|document|work|software)
proprietary | reproduced | no part of this (?:publication|document|book|work) may be reproduced
"""

#: Names of licences that mean nothing else, wherever they stand.
NAMES = r"""
gpl-3.0 | gnu gpl gplv3 | (?:gnu )?(?:gplv3|gpl(?: v| version)? ?3(?: 0)?|general public license(?: version| v)? ?3(?: 0)?)
gpl-2.0 | gnu gpl gplv2 | (?:gnu )?(?:gplv2|gpl(?: v| version)? ?2(?: 0)?|general public license(?: version| v)? ?2(?: 0)?)
lgpl-3.0 | lesser lgpl lgplv3 | (?:gnu )?(?:lgplv3|lgpl(?: v| version)? ?3(?: 0)?|lesser general public license(?: version| v)? ?3(?: 0)?)
lgpl-2.1 | lesser lgpl | (?:gnu )?(?:lgpl(?: v| version)? ?2 1|lesser general public license(?: version| v)? ?2 1)
lgpl | lesser lgpl | (?:gnu )?(?:lgpl|lesser general public license)
agpl-3.0 | affero agpl agplv3 | (?:gnu )?(?:agplv3|agpl(?: v| version)? ?3(?: 0)?|affero general public license(?: version| v)? ?3(?: 0)?)
agpl | affero agpl | (?:gnu )?(?:agpl|affero general public license)
gpl | gpl | (?:gnu )?gpl
gfdl-1.3 | gfdl documentation | (?:gnu free documentation license|gfdl)(?: version| v)? 1 3
gfdl | gfdl documentation | gnu free documentation license|gfdl
apache-2.0 | apache | apache(?: software)?(?: license)?(?: version| v)? ?2 0
apache-1.1 | apache | apache(?: software)?(?: license)?(?: version| v)? ?1 1
bsd-2-clause | bsd | (?:simplified|freebsd|2 clause|two clause) bsd license|bsd 2 clause(?: license)?
bsd-3-clause | bsd | (?:new|modified|revised|3 clause|three clause) bsd license|bsd 3 clause(?: license)?
bsd-4-clause | bsd | (?:original|4 clause|four clause) bsd license|bsd 4 clause(?: license)?
bsd | bsd | bsd license
mpl-2.0 | mozilla mpl | (?:mozilla public license|mpl)(?: version| v)? 2 0
mpl-1.1 | mozilla mpl | (?:mozilla public license|mpl)(?: version| v)? 1 1
mpl | mozilla | mozilla public license
epl-2.0 | eclipse epl | (?:eclipse public license|epl)(?: version| v)? 2 0
epl-1.0 | eclipse epl | (?:eclipse public license|epl)(?: version| v)? 1 0
epl | eclipse | eclipse public license
eupl-1.2 | eupl union | (?:european union public licen[cs]e|eupl)(?: version| v)? 1 2
eupl | eupl union | european union public licen[cs]e|eupl
cddl-1.0 | cddl | (?:common development and distribution license|cddl)(?: version| v)? 1 0
cddl | cddl development | common development and distribution license|cddl
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-4.0 | cc | cc by 4 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-3.0 | cc | cc by 3 0
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc | cc | cc by nc
cc-by-sa | cc | cc by sa
cc-by-nd | cc | cc by nd
cc-by-nc-sa | noncommercial | creative commons attribution non ?commercial share ?alike
cc-by-nc-nd | noncommercial | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc | noncommercial | creative commons attribution non ?commercial
cc-by-sa | sharealike | creative commons attribution share ?alike
cc-by-nd | noderivatives noderivs | creative commons attribution no ?deriv(?:ative)?s
cc-by | attribution | creative commons attribution
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
creative-commons | creative | creative commons license
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl
bsl-1.0 | boost | boost software license(?: version)?(?: 1 0)?
busl-1.1 | business | business source license(?: version)?(?: 1 1)?
sspl-1.0 | server sspl | server side public license|sspl
elastic-2.0 | elastic | elastic license(?: version)?(?: 2 0)?
artistic-2.0 | artistic | artistic license 2 0
artistic | artistic | artistic license
isc | isc | isc license
zlib | zlib | zlib(?: libpng)? license
ofl-1.1 | sil ofl | (?:sil )?open font license(?: version)?(?: 1 1)?|sil ofl
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
postgresql | postgresql | postgresql license
psf-2.0 | python psf | python software foundation license|psf license
php-3.01 | php | php license(?: version)?(?: 3 01)?
ruby | ruby | ruby license
openssl | openssl | openssl license
x11 | x11 | x11 license
vim | vim | vim license
w3c | w3c | w3c software(?: notice and)? license
unicode | unicode | unicode(?: dfs 2016)? license agreement
ncsa | ncsa illinois | university of illinois ncsa open source license|ncsa license
afl-3.0 | academic | academic free license(?: version| v)?(?: 3 0)?
osl-3.0 | osl | open software license(?: version| v)?(?: 3 0)?
cpl-1.0 | common | common public license(?: version)?(?: 1 0)?
cpal-1.0 | cpal | common public attribution license(?: version)?(?: 1 0)?
ecl-2.0 | educational | educational community license(?: version)?(?: 2 0)?
upl-1.0 | universal | universal permissive license(?: version)?(?: 1 0)?
mulan-2.0 | mulan | mulan permissive software license(?: v2)?
odbl-1.0 | odbl database | open database license|odbl
odc-by-1.0 | odc | odc by(?: 1 0)?
pddl-1.0 | pddl | public domain dedication and license|pddl
cecill-2.1 | cecill | cecill(?: free software license agreement)?(?: 2 1)?
openrail | openrail rail | (?:creativeml )?open ?rail m(?: license)?
llama | llama | llama [23](?: \d)? community license(?: agreement)?
"""

#: Phrases that count wherever they stand, also inside a longer detection.
BASE = """
gpl | gnu | gnu general public license
apache | apache | apache license
cc-by | cc | cc by
mit | mit | mit license
"""

#: Short names that mean a licence only where one is granted.
SHORT_NAMES = "mit isc bsd zlib x11 vim ruby php apache perl python curl ntp postgresql unlicense openssl ncsa"

#: Wordings that grant a licence, and how a licence is named by its identifier.
GRANT = (r"(?:licensed|released|distributed|published|provided|available|shared) under (?:the )?(?:terms of (?:the )?)?"
         r"(?:{name})(?: licen[cs]e)?")
IDENTIFIER = r"(?:spdx )?license(?: identifier)? (?:{name})(?: only| or later)?"


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    base: bool = False


def _rules(table: str, confidence: float, form: str = "{name}", base: bool = False) -> list[Rule]:
    lines = (line.split(" | ") for line in table.strip().splitlines())
    return [Rule(label, tuple(keywords.split()), form.replace("{name}", pattern), confidence, base)
            for label, keywords, pattern in lines]


def default_rules() -> list[Rule]:
    """All rules, the strongest first: notices, grants, identifiers, names, base phrases."""
    short = "\n".join(f"{name} | {name} | {name}" for name in SHORT_NAMES.split())
    return (_rules(NOTICES, 0.99) + _rules(NAMES, 0.95, GRANT) + _rules(short, 0.9, GRANT)
            + _rules(NAMES, 0.9, IDENTIFIER) + _rules(short, 0.85, IDENTIFIER)
            + _rules(NAMES, 0.6) + _rules(BASE, 0.5, base=True))
