"""License detection rules, in descending order of priority.

Each line has a label, prefilter keywords, and a regular expression. A rule is evaluated only if one of its keywords is
among the text's alphabetic tokens. Patterns match normalized text (lowercase, single-spaced, no punctuation), so
`GPL-2.0` becomes `gpl 2 0`. Uppercase names in the patterns are the macros defined below.
"""

import re
from typing import NamedTuple

_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "GRANTED": "(?:licen[sc]ed|released|distributed|published|available|provided)",
    "UNDER": "under (?:the terms of )?(?:the |an? )?",
    "V": "(?:version |ver |v ?)?",
    "JOINED_V": "(?: version | ver | v | v| |v)?",
    "GAP": "(?:[^ ]+ ){0,12}?",
    "LATER": "or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "BY_FSF": "(?:as published by the free software foundation )?(?:either )?",
    "SPDX": "spdx licen[sc]e identifier",
    "CC": "creative commons attribution",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:s|atives|ative works)",
}

# Statements that a license does not apply. They have no label and only suppress overlapping matches.
_NEGATION_RULES = """
-  under  not GRANTED UNDER(?:gnu )?(?:[al]?gpl|mit|bsd|apache|mozilla|general public|creative commons)
-  incompatible  incompatible with (?:the )?(?:gnu )?(?:[al]?gpl|mit|bsd|apache|mozilla|general public)
-  domain  not (?:yet )?in the public domain
"""

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = """
mit  spdx  SPDX mit
mit-0  spdx  SPDX mit 0
apache-2.0  spdx  SPDX apache 2 0
gpl-2.0  spdx  SPDX gpl 2 0
gpl-2.0-or-later  spdx  SPDX gpl 2 0 or later
gpl-3.0  spdx  SPDX gpl 3 0
gpl-3.0-or-later  spdx  SPDX gpl 3 0 or later
lgpl-2.1  spdx  SPDX lgpl 2 1
lgpl-3.0  spdx  SPDX lgpl 3 0
agpl-3.0  spdx  SPDX agpl 3 0
bsd-2-clause  spdx  SPDX bsd 2 clause
bsd-3-clause  spdx  SPDX bsd 3 clause
0bsd  spdx  SPDX 0bsd
isc  spdx  SPDX isc
mpl-2.0  spdx  SPDX mpl 2 0
epl-2.0  spdx  SPDX epl 2 0
bsl-1.0  spdx  SPDX bsl 1 0
zlib  spdx  SPDX zlib
unlicense  spdx  SPDX unlicense
cc0-1.0  spdx  SPDX cc0 1 0
"""

# Phrases unique to a single license's text or standard notice.
_LICENSE_TEXT_RULES = """
mit  hereby  permission is hereby granted free of charge to any person obtaining a copy of this software
mit  substantial  this permission notice GAPshall be included in all copies or substantial portions
x11  consortium  the name of the x consortium shall not be used in advertising
isc  hereby  with or without fee is hereby granted provided that the above copyright notice
0bsd  hereby  with or without fee is hereby granted the software is provided as is
bsd  redistribution  redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause  endorse  neither the name of GAPnor the names of its contributors may be used to endorse
bsd-4-clause  advertising  all advertising materials mentioning features or use of this software must display
apache-2.0  apache  apache LICENSE version 2 0 january 2004
apache-2.0  apache  apache LICENSE version 2 0 the LICENSE you may not use this file except in compliance
apache-1.1  apache  products derived from this software may not be called apache
gpl-1.0  february  general public LICENSE version 1 february 1989
gpl-2.0  gnu  gnu general public LICENSE version 2 june 1991
gpl-3.0  gnu  gnu general public LICENSE version 3 29 june 2007
gpl-3.0  copyleft  gnu general public LICENSE is a free copyleft LICENSE for software and other kinds of works
lgpl-2.0  library  library general public LICENSE version 2 june 1991
lgpl-2.1  lesser  lesser general public LICENSE version 2 1 february 1999
lgpl-3.0  lesser  lesser general public LICENSE incorporates the terms and conditions of version 3 of GAPLICENSE
agpl-3.0  affero  affero general public LICENSE version 3 19 november 2007
agpl-3.0  cooperation  ensure cooperation with the community in the case of network server software
gfdl  invariant  with no invariant sections no front cover texts and no back cover texts
classpath-exception  independent  give you permission to link this library with independent modules
mpl-2.0  mpl  if a copy of the mpl was not distributed with this file
mpl-1.1  developer  the initial developer of the original code is
epl  eclipse  the accompanying program is provided under the terms of this eclipse public LICENSE
cddl  cddl  include this cddl header in each file
bsl-1.0  organization  to any person or organization obtaining a copy of the software and accompanying documentation
zlib  misrepresented  the origin of this software must not be misrepresented
unlicense  unencumbered  this is free and unencumbered software released into the public domain
cc0-1.0  waived  has waived all copyright and related or neighbou?ring rights
ncsa  disclaimers  retain the above copyright notice this list of conditions and the following disclaimers
postgresql  hereby  without fee and without a written agreement is hereby granted
hpnd  supporting  both that copyright notice and this permission notice appear in supporting documentation
ofl  font  to any person obtaining a copy of the font software
psf-2.0  psf  this LICENSE agreement is between the python software foundation psf
artistic-1.0  semblance  maintains some semblance of artistic control over the development of the package
beerware  beer  if we meet some day and you think this stuff is worth it you can buy me a beer
json  evil  the software shall be used for good not evil
blessing  blessing  in place of a legal notice here is a blessing
fsfap  royalty  are permitted in any medium without royalty provided the copyright notice
fsful  unlimited  the free software foundation gives unlimited permission to copy distribute and modify it
unicode  unicode  to any person obtaining a copy of the unicode data files
proprietary  unauthorized,unauthorised  unauthori[sz]ed copying of this file via any medium is strictly prohibited
proprietary  reproduced  no part of this (?:publication|book|document|work) may be reproduced
"""

# Exact license names, mostly versioned, and their URLs.
_LICENSE_NAME_RULES = """
apache-1.0  apache  apache (?:software )?LICENSE V1 0
apache-1.1  apache  apache (?:software )?LICENSE V1 1
apache-2.0  apache  apache (?:software )?LICENSE V2(?: 0)?
apache-2.0  apache  apache ?2(?: 0)? LICENSE|UNDERapache 2(?: 0)?|LICENSE apache 2 0
apache-2.0  apache  apache org licenses license 2 0
gpl-1.0  general  general public LICENSE BY_FSFV1
gpl-2.0  general  general public LICENSE BY_FSFV2(?: 0)?
gpl-2.0-or-later  general  general public LICENSE BY_FSFV2 (?:0 )?(?:of the LICENSE )?LATER
gpl-2.0  gpl,gplv  gplJOINED_V2(?: 0)?
gpl-2.0-or-later  gpl,gplv  gplJOINED_V2 (?:0 )?LATER
gpl-2.0  gnu  version 2 of the gnu general public LICENSE
gpl-3.0  general  general public LICENSE BY_FSFV3(?: 0)?
gpl-3.0-or-later  general  general public LICENSE BY_FSFV3 (?:0 )?(?:of the LICENSE )?LATER
gpl-3.0  gpl,gplv  gplJOINED_V3(?: 0)?
gpl-3.0-or-later  gpl,gplv  gplJOINED_V3 (?:0 )?LATER
gpl-3.0  gnu  version 3 of the gnu general public LICENSE
lgpl-2.0  library  library general public LICENSE BY_FSFV2(?: 0)?(?: (?:of the LICENSE )?LATER)?
lgpl-2.1  lesser  lesser general public LICENSE BY_FSFV2(?: [01])?
lgpl-2.1-or-later  lesser  lesser general public LICENSE BY_FSFV2 (?:[01] )?(?:of the LICENSE )?LATER
lgpl-2.1  lgpl,lgplv  lgplJOINED_V2 1
lgpl-3.0  lesser  lesser general public LICENSE BY_FSFV3(?: 0)?
lgpl-3.0-or-later  lesser  lesser general public LICENSE BY_FSFV3 (?:0 )?(?:of the LICENSE )?LATER
lgpl-3.0  lgpl,lgplv  lgplJOINED_V3(?: 0)?
agpl-1.0  affero  affero general public LICENSE BY_FSFV1
agpl-3.0  affero  affero general public LICENSE BY_FSFV3(?: 0)?
agpl-3.0-or-later  affero  affero general public LICENSE BY_FSFV3 (?:0 )?(?:of the LICENSE )?LATER
agpl-3.0  agpl,agplv  agplJOINED_V3(?: 0)?
gfdl-1.2  documentation,gfdl  (?:free documentation LICENSE|gfdl) V1 2
gfdl-1.3  documentation,gfdl  (?:free documentation LICENSE|gfdl) V1 3
mit  opensource  opensource org licenses? mit(?: license)?
mit  expat  expat LICENSE
mit-0  mit  mit no attribution|mit 0 LICENSE
x11  x  (?:mit )?x11 LICENSE
0bsd  bsd  (?:bsd zero clause|zero clause bsd|0bsd)(?: LICENSE)?
bsd-2-clause  bsd  (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: LICENSE)?
bsd-2-clause  bsd,freebsd  (?:simplified bsd|freebsd) LICENSE
bsd-2-clause-patent  bsd  bsd 2 clause (?:plus )?patent
bsd-3-clause  bsd  (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-3-clause  bsd  (?:new|modified|revised) bsd LICENSE
bsd-3-clause-clear  bsd  clear bsd LICENSE|bsd 3 clause clear
bsd-4-clause  bsd  bsd (?:4|four) clause|(?:original|old|4 clause) bsd LICENSE
isc  isc  isc LICENSE
mpl-1.0  mozilla,mpl  (?:mozilla public LICENSE|mpl) V1 0
mpl-1.1  mozilla,mpl  (?:mozilla public LICENSE|mpl) V1 1
mpl-2.0  mozilla,mpl  (?:mozilla public LICENSE|mpl) V2(?: 0)?
npl  netscape  netscape public LICENSE
epl-1.0  eclipse,epl  (?:eclipse public LICENSE|epl) V1 ?0
epl-2.0  eclipse,epl  (?:eclipse public LICENSE|epl) V2 ?0
edl-1.0  eclipse  eclipse distribution LICENSE
cpl-1.0  common  common public LICENSE
cpal-1.0  attribution  common public attribution LICENSE
ipl-1.0  ibm  ibm public LICENSE
cddl-1.0  distribution,cddl  (?:common development and distribution LICENSE|cddl) V1 0
cddl-1.1  distribution,cddl  (?:common development and distribution LICENSE|cddl) V1 1
eupl-1.1  european,eupl  (?:european union public LICENSE|eupl) V1 1
eupl-1.2  european,eupl  (?:european union public LICENSE|eupl) V1 2
cecill-2.1  cecill  cecill (?:free software LICENSE agreement )?V2 1
cecill-b  cecill  cecill b
cecill-c  cecill  cecill c
artistic-1.0  artistic  artistic LICENSE V1(?: 0)?
artistic-2.0  artistic  artistic LICENSE V2(?: 0)?
perl  perl  under the same terms as perl itself
afl-2.1  academic  academic free LICENSE V2 1
afl-3.0  academic  academic free LICENSE V3(?: 0)?
osl-3.0  software  open software LICENSE V3(?: 0)?
ecl-2.0  educational  educational community LICENSE
bsl-1.0  boost  boost software LICENSE|boost org license 1 0
zlib  zlib  zlib (?:libpng )?LICENSE
libpng  libpng,png  (?:libpng|png reference library) LICENSE
ijg  jpeg  independent jpeg group LICENSE
ftl  freetype  freetype (?:project )?LICENSE
imagemagick  imagemagick  imagemagick LICENSE
curl  curl  curl LICENSE
openssl  openssl,ssleay  (?:openssl|ssleay) LICENSE
oldap  openldap  openldap public LICENSE
postgresql  postgresql  postgresql LICENSE
sleepycat  sleepycat  sleepycat (?:public )?LICENSE
psf-2.0  python,psf  (?:python software foundation|psf) LICENSE
php  php  php LICENSE V3 01?|UNDERphp LICENSE
ruby  ruby  UNDERruby LICENSE
vim  vim  vim LICENSE
zpl  zope  zope public LICENSE
erlpl-1.1  erlang  erlang public LICENSE
lppl  latex  latex project public LICENSE
ncsa  ncsa  (?:university of illinois )?ncsa open source LICENSE
nasa-1.3  nasa  nasa open source agreement
w3c  w  w3c (?:software |document )(?:notice and |and document )?LICENSE
unicode  unicode  unicode (?:inc )?LICENSE (?:agreement|v3)
icu  icu  icu LICENSE
ms-pl  microsoft  microsoft public LICENSE
ms-rl  microsoft  microsoft reciprocal LICENSE
apsl  apple  apple public source LICENSE
upl-1.0  permissive  universal permissive LICENSE
qpl-1.0  q  q public LICENSE
rpl  reciprocal  reciprocal public LICENSE
blueoak-1.0.0  oak  blue oak model LICENSE
mulanpsl-2.0  mulan  mulan (?:psl|permissive software LICENSE) V2
unlicense  unlicense  the unlicense|unlicense org
wtfpl  wtfpl  wtfpl
beerware  beer,beerware  beer ?ware LICENSE
ofl-1.1  font,ofl  (?:open font LICENSE|ofl) V1 1
ufl-1.0  ubuntu  ubuntu font LICENSE
llvm-exception  llvm  with llvm exceptions?
classpath-exception  classpath  classpath exception
gcc-exception  gcc  gcc runtime library exception
cc0-1.0  cc  cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0  creative  creative commons (?:zero|cc0)
cc0-1.0  creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
cc-by  cc  cc by [1-4] [05]|UNDERcc by|cc by LICENSE
cc-by  creative  CC
cc-by  creativecommons  creativecommons org licenses by
cc-by-sa  cc  (?:UNDER)?cc by sa
cc-by-sa  creative  CC SA
cc-by-sa  creativecommons  creativecommons org licenses by sa
cc-by-nd  cc  (?:UNDER)?cc by nd
cc-by-nd  creative  CC ND
cc-by-nd  creativecommons  creativecommons org licenses by nd
cc-by-nc  cc  (?:UNDER)?cc by nc
cc-by-nc  creative  CC NC
cc-by-nc  creativecommons  creativecommons org licenses by nc
cc-by-nc-sa  cc  (?:UNDER)?cc by nc sa
cc-by-nc-sa  creative  CC NC SA
cc-by-nc-sa  creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd  cc  (?:UNDER)?cc by nc nd
cc-by-nc-nd  creative  CC NC ND
cc-by-nc-nd  creativecommons  creativecommons org licenses by nc nd
lal  art  free art LICENSE|licence art libre
odbl-1.0  database,odbl  open database LICENSE|odbl
odc-by-1.0  commons,odc  open data commons attribution LICENSE|odc by
pddl-1.0  dedication  public domain dedication and LICENSE
cdla-permissive  permissive  (?:community data LICENSE agreement|cdla) permissive
cdla-sharing  sharing  (?:community data LICENSE agreement|cdla) sharing
ogl  government  open government LICENSE
etalab-2.0  ouverte  licence ouverte
dl-de  datenlizenz  datenlizenz deutschland
openrail  openrail  openrail(?: m)? LICENSE
sspl-1.0  server  server side public LICENSE
busl-1.1  business  business source LICENSE
elastic-2.0  elastic  elastic LICENSE
fsl  functional  functional source LICENSE
commons-clause  commons  commons clause LICENSE condition
polyform-noncommercial  polyform  polyform NC
polyform-shield  polyform  polyform shield
hippocratic  hippocratic  hippocratic LICENSE
"""

# License family names, without a specific version.
_LICENSE_FAMILY_RULES = """
mit  mit  mit license
apache  apache  apache license
gpl  general  general public license
mit  mit  mit licence|mit licensed|GRANTED UNDERmit|LICENSE mit
apache  apache  apache licence|apache software LICENSE
gpl  general  general public licence
gpl  gpl  gnu gpl|UNDERgpl|gpl LICENSEd?
lgpl  lesser,library  (?:lesser|library) general public LICENSE
lgpl  lgpl  lgpl
agpl  affero  affero (?:general public LICENSE|gpl)
agpl  agpl  agpl
gfdl  documentation,gfdl  free documentation LICENSE|gfdl
bsd  bsd  bsd (?:style |like )?LICENSEd?
mpl  mozilla  mozilla public LICENSE
epl  eclipse  eclipse public LICENSE
cddl  distribution  common development and distribution LICENSE
eupl  european,eupl  european union public LICENSE|eupl
cecill  cecill  cecill
artistic  artistic  UNDERartistic LICENSE
afl  academic  academic free LICENSE
osl  software  open software LICENSE
ofl  font  open font LICENSE
creative-commons  creative  creative commons
"""

# Phrases that imply licensing terms without naming a license.
_HINT_RULES = """
public-domain  domain  (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
proprietary  reserved  all rights reserved
proprietary  vorbehalten  alle rechte vorbehalten
proprietary  droits  tous droits réservés
proprietary  derechos  todos los derechos reservados
proprietary  direitos  todos os direitos reservados
proprietary  diritti  tutti i diritti riservati
proprietary  proprietary  proprietary and confidential|confidential and proprietary
proprietary  agreement  end user LICENSE agreement
non-commercial  commercial,noncommercial  for NC (?:use|purposes) only|not for commercial use
research-only  research  for (?:academic )?research (?:use|purposes) only
no-redistribution  redistribute,redistributed  do not redistribute|may not be redistributed
unspecified  license,licence  see (?:the )?LICENSE (?:txt |md )?(?:file )?for (?:more )?details
"""


class LicenseRule(NamedTuple):
    """A license detection rule. Ties in priority are broken in favor of the lower rule number."""

    number: int
    priority: int
    confidence: float
    label: str | None
    keywords: list[str]
    pattern: str


def _parse_rules(tiers: list[tuple[str, float]]) -> list[LicenseRule]:
    macro_regex = re.compile("|".join(sorted(_PATTERN_MACROS, key=len, reverse=True)))
    rules = []
    for rank, (table, confidence) in enumerate(tiers):
        for line in table.strip().splitlines():
            label, keywords, pattern = line.split("  ")
            pattern = macro_regex.sub(lambda match: _PATTERN_MACROS[match[0]], pattern)
            label = None if label == "-" else label
            rules.append(
                LicenseRule(
                    len(rules),
                    len(tiers) - rank,
                    confidence,
                    label,
                    keywords.split(","),
                    pattern,
                )
            )
    return rules


RULES = _parse_rules(
    [
        (_NEGATION_RULES, 0.0),
        (_SPDX_TAG_RULES, 1.0),
        (_LICENSE_TEXT_RULES, 0.95),
        (_LICENSE_NAME_RULES, 0.9),
        (_LICENSE_FAMILY_RULES, 0.7),
        (_HINT_RULES, 0.4),
    ]
)
