"""Detection rules for licences and rights statements.

Patterns are regular expressions matched against normalized text: lower-case words separated by single
spaces, with punctuation removed (``CC BY-NC 4.0`` becomes ``cc by nc 4 0``). They match whole words only.
Every match contains one of the rule's keywords, so a rule is evaluated only on texts that contain one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. A rule without a label reports nothing and only suppresses detections inside its match."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    base: bool = False


# Each line contains a label, keywords and a pattern. <v> matches an optional "version", "ver" or "v" before
# a number, <l> matches either spelling of "licence", and <n> matches up to n arbitrary words.

_FALSE_POSITIVE_RULES = r"""
-  gpl,lgpl,agpl,mit,bsd,apache  (not|never) (be )?(licen[sc]ed|released|distributed|available) under (the )?(gnu )?([al]?gpl|mit|bsd|apache)( <l>)?
-  compatible,incompatible       (in)?compatible with (the )?(gnu )?([al]?gpl|mit|bsd|apache)( <l>)?
-  domain                        (not|never) (yet )?in the public domain
-  domain                        (in the )?public domain (name|names|controller|registry)
-  license,licence               (fahren|angeln|jagen|software|vertrag) mit <l>
"""

_CLAUSE_RULES = r"""
mit                 hereby           permission is hereby granted free of charge to any person obtaining a copy of this software
mit                 substantial      this permission notice (including the next paragraph )?shall be included in all copies or substantial portions
x11                 consortium       the name of the x consortium shall not be used in advertising
ncsa                deal             to deal with the software without restriction
isc                 hereby           permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted
hpnd                hereby           permission to use copy modify (and )?distribute (and sell )?this software and its documentation for any purpose (and without fee )?is hereby granted
bsd                 redistribution   redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause        endorse          neither the name of <8>nor the names of (its|their) contributors may be used to endorse
bsd-4-clause        advertising      all advertising materials mentioning features or use of this software must display
bsd-3-clause-clear  patent           no express or implied <l>s to any party s patent rights are granted
apache-2.0          asf              licensed to the apache software foundation asf under one or more contributor <l> agreements
apache-2.0          reproduction     terms and conditions for use reproduction and distribution
apache-1.1          apache           this product includes software developed by the apache software foundation
gpl-2.0             freedom          the <l>s for most software are designed to take away your freedom
gpl-3.0             copyleft         the gnu general public <l> is a free copyleft <l> for software
agpl-3.0            cooperation      designed to ensure cooperation with the community in the case of network server software
lgpl-2.1            lesser           this is the first released version of the lesser gpl
lgpl-3.0            incorporates     lesser general public <l> incorporates the terms and conditions of version 3
gfdl                invariant        with no invariant sections no front cover texts and no back cover texts
classpath-exception classpath        (subject to|with) the classpath exception
gcc-exception       gcc              gcc runtime library exception
llvm-exception      llvm             with llvm exceptions?
fsfap               royalty          copying and distribution of this file with or without modification are permitted in any medium without royalty
fsful               unlimited        gives unlimited permission to copy (and or )?distribute (and modify )?it
mpl-2.0             mpl              if a copy of the mpl was not distributed with this file
mpl-2.0             secondary        this source code form is incompatible with secondary <l>s
epl                 accompanying     the accompanying program is provided under the terms of this eclipse public <l>
cddl                cddl             include this cddl header in each file
zlib                misrepresented   the origin of this software must not be misrepresented
bsl-1.0             organization     free of charge to any person or organization obtaining a copy of the software
unlicense           unencumbered     this is free and unencumbered software released into the public domain
cc0-1.0             waived           has waived all copyright and related or neighbou?ring rights
cc0-1.0             dedicated        dedicated all copyright and related and neighbou?ring rights
beerware            beer             you can buy me a beer in return
json                evil             the software shall be used for good not evil
blessing            blessing         in place of a legal notice here is a blessing
postgresql          fee              without fee and without a written agreement is hereby granted
openssl             openssl          this product includes software developed by the openssl project
php                 php              this product includes php software freely available from
ofl-1.1             font             neither the font software nor any of its individual components
artistic            semblance        maintains some semblance of artistic control
artistic            perl             under the same terms as (the )?perl (5 )?(programming language system )?itself
ruby                ruby             under the same terms as ruby
unicode             unicode          obtaining a copy of the unicode data files
w3c                 w3c              w3c liability trademark (and )?(permissive )?document (use|<l>) rules apply
fair                instrument       usage of the works is permitted provided that this instrument is retained
ogl-uk              sector           contains public sector information licensed under
us-government-work  government       is a work of the (united states|u s|us) (federal )?government
cc-by               unrestricted     permits unrestricted (re )?use distribution and reproduction in any medium provided the original
proprietary         reproduced       no part of this (book|publication|work|document|website|material) may be (used or )?reproduced
proprietary         unauthorized,unauthorised  unauthori[sz]ed (copying|reproduction|distribution|use) <8>is (strictly )?prohibited
proprietary         rewritten        may not be published broadcast rewritten or redistributed
proprietary         sold             (is|are) licensed not sold
"""

_EXACT_NAME_RULES = r"""
apache-2.0          apache           apache (software )?(<l> )?<v>2( 0)?( <l>)?
apache-2.0          apache           apache org <l>s <l> 2 0
apache-1.1          apache           apache (software )?<l> <v>1 1
apache-1.0          apache           apache (software )?<l> <v>1 0
mit-0               mit              mit (no attribution|0 <l>)
mit-cmu             cmu              (mit )?cmu <l>
mit                 mit              (spdx <l> identifier|opensource org <l>s?|choosealicense com <l>s) mit
mit                 expat            expat <l>
x11                 x11              (mit )?x11 <l>
0bsd                0bsd             0bsd
0bsd                bsd              (bsd zero clause|zero clause bsd)( <l>)?
bsd-1-clause        bsd              (bsd (1|one) clause|(1|one) clause bsd)( <l>)?
bsd-2-clause-patent bsd              bsd (2 clause )?(plus )?patent( <l>)?
bsd-2-clause        bsd              (bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( <l>)?
bsd-2-clause        freebsd          freebsd <l>
bsd-3-clause-clear  bsd              (clear bsd|bsd 3 clause clear)( <l>)?
bsd-3-clause        bsd              (bsd (3|three) clause|(3|three) clause bsd|(new|modified|revised) bsd)( <l>)?
bsd-4-clause        bsd              (bsd (4|four) clause|(4|four) clause bsd)( <l>)?|(original|old) bsd <l>
isc                 isc              isc <l>|<l> (identifier )?isc
mpl-2.0             mozilla,mpl      (mozilla public <l>|mpl) <v>2( 0)?
mpl-1.1             mozilla,mpl      (mozilla public <l>|mpl) <v>1 1
mpl-1.0             mozilla,mpl      (mozilla public <l>|mpl) <v>1 0
npl-1.1             netscape         netscape public <l>( <v>1 1)?
epl-2.0             eclipse,epl      (eclipse public <l>|epl) <v>2( 0)?
epl-1.0             eclipse,epl      (eclipse public <l>|epl) <v>1( ?0)?
edl-1.0             eclipse          eclipse distribution <l>
cpl-1.0             common           common public <l>
cpal-1.0            attribution      common public attribution <l>
ipl-1.0             ibm              ibm public <l>
cddl-1.1            cddl,development (cddl|common development and distribution <l>) <v>1 1
cddl-1.0            cddl,development (cddl|common development and distribution <l>) <v>1 0
spl-1.0             sun              sun public <l>
sissl               sun              sun industry standards source <l>
eupl-1.2            eupl,european    (eupl|european union public <l>) <v>1 2
eupl-1.1            eupl,european    (eupl|european union public <l>) <v>1 1
cecill-b            cecill           cecill b
cecill-c            cecill           cecill c
cecill-2.1          cecill           cecill (free software <l> agreement )?<v>2 1
artistic-2.0        artistic         artistic (<l> )?<v>2 0
artistic-1.0        artistic         artistic (<l> )?<v>1 0
clartistic          clarified        clarified artistic <l>
afl-3.0             academic,afl     (academic free <l>|afl) <v>3 0
afl-2.1             academic,afl     (academic free <l>|afl) <v>2 1
osl-3.0             software,osl     (open software <l>|osl) <v>3 0
osl-2.1             software,osl     (open software <l>|osl) <v>2 1
nposl-3.0           profit           non profit open software <l>( <v>3 0)?
ecl-2.0             educational,ecl  (educational community <l>|ecl) <v>2 0
upl-1.0             permissive       universal permissive <l>
bsl-1.0             boost            boost software <l>|boost org <l> 1 0
ms-pl               microsoft        microsoft (public|permissive) <l>
ms-rl               microsoft        microsoft reciprocal <l>
ms-rsl              microsoft        microsoft reference source <l>
apsl-2.0            apple            apple public source <l>
psf-2.0             python,psf       (python software foundation|psf) <l>
cnri-python         cnri             cnri (python |open source )?<l>
php                 php              php <l>( <v>3 01?)?
zend-2.0            zend             zend (engine )?<l>
ruby                ruby             ruby (s )?<l>
tcl                 tcl              tcl (tk )?<l>
vim                 vim              vim <l>
zpl                 zope             zope public <l>
erlpl-1.1           erlang           erlang public <l>
qpl-1.0             q                q public <l>
lppl                latex,lppl       latex project public <l>|lppl
zlib                zlib             zlib (libpng )?<l>
libpng              libpng           libpng <l>
curl                curl             curl <l>
icu                 icu              icu <l>
ntp                 ntp              ntp <l>
ftl                 freetype         freetype (project )?<l>
ijg                 jpeg             independent jpeg group <l>
imagemagick         imagemagick      imagemagick <l>
openssl             openssl,ssleay   (openssl|ssleay) <l>
oldap               openldap         openldap public <l>
postgresql          postgresql       postgresql <l>
sleepycat           sleepycat        sleepycat (public )?<l>
ncsa                ncsa             (university of illinois )?ncsa (open source )?<l>
nasa-1.3            nasa             nasa open source agreement
wxwindows           wxwindows        wxwindows (library )?<l>
hpnd                historical       historical permission notice and disclaimer
rpl                 reciprocal       reciprocal public <l>
rpsl-1.0            realnetworks     realnetworks public source <l>
lpl                 lucent           lucent public <l>
efl                 eiffel           eiffel forum <l>
cpol-1.02           project          code project open <l>
blueoak-1.0.0       oak              blue oak model <l>
mulanpsl            mulan            mulan (psl|permissive software <l>)
cal-1.0             autonomy         cryptographic autonomy <l>
unicode             unicode          unicode (inc )?(<l>|terms of use)
w3c                 w3c              w3c (software (and document )?(notice and )?|document )<l>
unlicense           unlicense        (the|identifier) unlicense|unlicense org
wtfpl               wtfpl            wtfpl
beerware            beer,beerware    beer ?ware <l>
sspl-1.0            server,sspl      server side public <l>|sspl <v>1
busl-1.1            business,busl    business source <l>|busl 1 1
elastic-2.0         elastic          elastic <l>( <v>2( 0)?)?
fsl                 functional       functional source <l>
commons-clause      clause           commons clause
confluent-community confluent        confluent community <l>
rsal                redis            redis source available <l>
polyform-nc         polyform         polyform non ?commercial
polyform-small      polyform         polyform small business
polyform-shield     polyform         polyform shield
prosperity          prosperity       prosperity public <l>
parity              parity           parity public <l>
hippocratic         hippocratic      hippocratic <l>
openrail            openrail,rail    (creativeml|bigscience|bigcode) open ?rail( m)?|openrail( m)? <l>
llama-community     llama            llama (\d ){0,2}community <l>
ofl-1.1             font,ofl         (sil )?(open font <l>|ofl) <v>1 1
ufl-1.0             ubuntu           ubuntu font <l>
ipa                 ipa              ipa font <l>
bitstream-vera      bitstream        bitstream vera (fonts? )?(<l>|copyright)
odbl-1.0            database,odbl    (open data commons )?open database <l>|odbl
odc-by-1.0          commons,odc      open data commons attribution( <l>)?|odc by
pddl-1.0            dedication       (open data commons )?public domain dedication (and )?<l>
cdla-permissive     permissive       (community data <l> agreement|cdla) permissive
cdla-sharing        sharing          (community data <l> agreement|cdla) sharing
c-uda-1.0           computational    computational use of data agreement
o-uda-1.0           agreement        open use of data agreement
ogl-canada          canada           open government <l> canada
ogl-uk-3.0          government       open government <l> <v>3( 0)?
ogl-uk-2.0          government       open government <l> <v>2( 0)?
opl-uk              parliament       open parliament <l>
etalab              ouverte,etalab   <l> (ouverte|etalab)
dl-de-by-2.0        datenlizenz      datenlizenz deutschland <1>namensnennung
dl-de-zero-2.0      datenlizenz      datenlizenz deutschland <1>zero
nlod                norwegian        norwegian <l> for open government data
iodl                italian          italian open data <l>
lal                 art              free art <l>|<l> art libre
opubl-1.0           publication      open publication <l>
open-game           game,gaming      open gam(e|ing) <l>
cern-ohl            cern             cern (open hardware <l>|ohl)
tapr-ohl-1.0        tapr             tapr open hardware <l>
shl                 solderpad        solderpad hardware <l>
gutenberg           gutenberg        project gutenberg (tm )?<l>
cc0-1.0             cc0              cc0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0             zero             (creative commons|cc) zero|creativecommons org publicdomain zero
cc-pdm-1.0          mark             (creative commons )?public domain mark|creativecommons org publicdomain mark
"""

_BASE_PHRASE_RULES = r"""
mit                 mit              mit license
apache              apache           apache license
gpl                 license          general public license
"""

_FAMILY_NAME_RULES = r"""
mit                 mit              (licen[sc]ed|released|distributed|published|available) under (the terms of )?(the |an? )?mit( style)?( <l>)?
mit                 mit              mit (licence|licen[sc]ed|lizenz|style <l>)|(licence|licencia|licenza|licença) mit
apache              apache           apache (software <l>|licence|licen[sc]ed|lizenz)|(licence|licencia|licenza) apache
bsd                 bsd              bsd (style |like )?(<l>d?|lizenz)|(licence|licencia|licenza) bsd
gpl                 publique         licence publique générale( gnu)?
gpl                 licencia         licencia pública general( de gnu)?
mpl                 mozilla          mozilla public <l>
epl                 eclipse          eclipse public <l>
cddl                cddl,development common development and distribution <l>|cddl <l>
eupl                eupl,european    european union public <l>|eupl
cecill              cecill           cecill
artistic            artistic         (perl|under the|terms of the) artistic <l>
afl                 academic         academic free <l>
osl                 software         open software <l>
ecl                 educational      educational community <l>
ofl                 font             (sil )?open font <l>
ogl-uk              government       open government <l>
cc                  commons          creative commons( <l>| lizenz)?
"""

_RIGHTS_STATEMENT_RULES = r"""
all-rights-reserved reserved         all rights (are )?reserved
all-rights-reserved vorbehalten      alle rechte vorbehalten
all-rights-reserved droits           tous droits r[ée]serv[ée]s
all-rights-reserved derechos         todos los derechos reservados|reservados todos los derechos
all-rights-reserved diritti          tutti i diritti (sono )?riservati
all-rights-reserved direitos         todos os direitos reservados
all-rights-reserved voorbehouden     alle rechten voorbehouden
all-rights-reserved wszelkie         wszelkie prawa zastrze[żz]one
all-rights-reserved защищены         [Вв]се права защищены
some-rights-reserved reserved        some rights reserved
proprietary         proprietary      proprietary and confidential|confidential and proprietary
proprietary         agreement        end user <l> agreement
proprietary         written          without (the )?(prior |express )written (permission|consent)
proprietary         nachdruck        nachdruck <4>(verboten|nur mit genehmigung)
proprietary         interdite        reproduction <4>interdite
proprietary         prohibida        prohibida (la|su) reproducci[óo]n
non-commercial      commercial,noncommercial  for (personal (and )?)?non ?commercial (use|purposes) only
non-commercial      commercial       (not|no) (be used )?(for )?commercial (use|purposes)
research-only       research,academic,educational  for (research|academic|educational) (use|purposes) only
no-redistribution   redistribute,redistribution  do not redistribute|not for redistribution
no-text-mining      mining           (rights for|no|use for) text and data mining
no-text-mining      train,training   not be used (for|to) train(ing)? <2>(ai|artificial intelligence|machine learning|language models?)
public-domain       domain           (in|into|dedicated to) the public domain
public-domain       gemeinfrei       gemeinfrei
public-domain       domaine          dans le domaine public
public-domain       dominio          (de|en el) dominio p[úu]blico
crown-copyright     crown            crown copyright
by-permission       permission       (reprinted|reproduced|republished) (by|with) (kind )?permission
copyright-notice    copyright        copyright (c |© )?(19|20)\d\d
copyright-notice    ©                © (19|20)\d\d
"""

_GNU_FAMILIES = {
    "agpl": ("affero", "affero (general public <l>|gpl)", ("3.0", "1.0")),
    "lgpl": (
        "lesser,library",
        "(lesser|library) (general public <l>|gpl)",
        ("3.0", "2.1", "2.0"),
    ),
    "gpl": ("license,licence", "general public <l>", ("3.0", "2.0", "1.0")),
    "gfdl": ("documentation", "free documentation <l>", ("1.3", "1.2", "1.1")),
}
_CC_TERMS = {
    "by": "(attribution|namensnennung|atribución|reconocimiento|paternité)",
    "nc": "(non ?commercial|nicht ?kommerziell|no ?comercial|pas d utilisation commerciale)",
    "sa": "(share ?alike|weitergabe unter gleichen bedingungen|compartir ?igual|partage dans les mêmes conditions)",
    "nd": "(no ?deriv(s|atives|ative works)|keine bearbeitung(en)?|sin ?derivadas|pas de modification)",
}
_CC_KINDS = ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")


def _gnu_lines(versioned: bool) -> Iterator[str]:
    for family, (keywords, name, versions) in _GNU_FAMILIES.items():
        name_pattern = f"(gnu )?({name}( {family})?|{family})"
        if not versioned:
            yield f"{family} {keywords},{family} (gnu )?{name}|(gnu|under the) {family}|{family} <l>d?"
        for version in versions if versioned else ():
            major, minor = version.split(".")
            version_pattern = f"{major}( 0)?" if minor == "0" else f"{major} {minor}"
            label = f"{family}-{version}"
            versioned_keywords = f"{family}v{major},{family}{major}"
            publisher_pattern = (
                "(as published by the free software foundation (either )?)?"
            )
            yield f"{label} {keywords},{family} {name_pattern} {publisher_pattern}<v>{version_pattern}|version {version_pattern} of the {name_pattern}"
            yield f"{label} {versioned_keywords} (gnu )?{family}v?{version_pattern}"


def _creative_commons_lines(versioned: bool) -> Iterator[str]:
    for kind in _CC_KINDS:
        short_name = kind.replace("-", " ")
        name_pattern = " ".join(_CC_TERMS[term] for term in kind.split("-"))
        for version in _CC_VERSIONS if versioned else (None,):
            label = f"cc-{kind}-{version}" if version else f"cc-{kind}"
            version_pattern = f" <v>{version.replace('.', ' ')}" if version else ""
            yield f"{label} cc,creativecommons (cc|creativecommons org <l>s) {short_name}{version_pattern}"
            yield f"{label} commons creative commons (lizenz )?({name_pattern}|{short_name})( <l>)?{version_pattern}"


def _parse_rules(
    lines: str | Iterator[str], confidence: float, base: bool = False
) -> Iterator[Rule]:
    for line in lines.strip().splitlines() if isinstance(lines, str) else lines:
        label, keywords, pattern = line.split(maxsplit=2)
        pattern = pattern.replace("<v>", "(version |ver |v ?)?").replace(
            "<l>", "licen[sc]e"
        )
        pattern = re.sub(r"<(\d+)>", r"(\\S+ ){0,\1}", pattern)
        yield Rule(
            None if label == "-" else label,
            tuple(keywords.split(",")),
            pattern,
            confidence,
            base,
        )


# In order of priority.
RULES = (
    *_parse_rules(_FALSE_POSITIVE_RULES, 0.0),
    *_parse_rules(_CLAUSE_RULES, 1.0),
    *_parse_rules(_gnu_lines(versioned=True), 0.9),
    *_parse_rules(_creative_commons_lines(versioned=True), 0.9),
    *_parse_rules(_EXACT_NAME_RULES, 0.9),
    *_parse_rules(_gnu_lines(versioned=False), 0.7),
    *_parse_rules(_creative_commons_lines(versioned=False), 0.7),
    *_parse_rules(_BASE_PHRASE_RULES, 0.7, base=True),
    *_parse_rules(_FAMILY_NAME_RULES, 0.7),
    *_parse_rules(_RIGHTS_STATEMENT_RULES, 0.5),
)
