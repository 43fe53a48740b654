"""Signature rules of licenses, in order of priority.

Each section names a keyword; its rules are tried only on texts that hold the
keyword. A rule is a label and a regular expression over lower-case words with
single spaces between them, matched at word borders. Earlier rules win.
"""

RULES = r"""
[gnu]
agpl-3.0-or-later: gnu affero general public license( as published by the free software foundation)? (either )?version 3( of the license)? or (at your option )?any later version
agpl-3.0: gnu affero general public license (version|v) ?3( 0)?
agpl-1.0: gnu affero general public license (version|v) ?1( 0)?
agpl: gnu affero general public license
agpl: gnu agpl( ?v?3)?
lgpl-3.0-or-later: gnu lesser general public license( as published by the free software foundation)? (either )?version 3( of the license)? or (at your option )?any later version
lgpl-2.1-or-later: gnu lesser general public license( as published by the free software foundation)? (either )?version 2 1( of the license)? or (at your option )?any later version
lgpl-2.0-or-later: gnu library general public license( as published by the free software foundation)? (either )?version 2( of the license)? or (at your option )?any later version
lgpl-3.0: gnu lesser general public license (version|v) ?3( 0)?
lgpl-2.1: gnu lesser general public license (version|v) ?2 1
lgpl-2.0: gnu library general public license (version|v) ?2( 0)?
lgpl: gnu (lesser|library) general public license
lgpl: gnu lgpl( v?[23]( [01])?)?
gpl-3.0-or-later: gnu general public license( as published by the free software foundation)? (either )?version 3( of the license)? or (at your option )?any later version
gpl-2.0-or-later: gnu general public license( as published by the free software foundation)? (either )?version 2( of the license)? or (at your option )?any later version
gpl-1.0-or-later: gnu general public license( as published by the free software foundation)? (either )?version 1( of the license)? or (at your option )?any later version
gpl-2.0-classpath: gnu general public license version 2 with the classpath exception
gpl-3.0: gnu general public license (version|v) ?3( 0)?
gpl-2.0: gnu general public license (version|v) ?2( 0)?
gpl-1.0: gnu general public license (version|v) ?1( 0)?
gfdl-1.3: gnu free documentation license version 1 3
gfdl-1.2: gnu free documentation license version 1 2
gfdl-1.1: gnu free documentation license version 1 1
gfdl: gnu free documentation license
gnu-all-permissive: gnu all permissive license
gpl: gnu gpl( v?[123]( 0)?)?
gpl: gnu public license
[gpl]
agpl-3.0: agpl ?v?3( 0)?( only| or later)?
lgpl-3.0: lgpl ?v?3( 0)?( only| or later)?
lgpl-2.1: lgpl ?v?2 1( only| or later)?
lgpl-2.0: lgpl ?v?2( 0)?( only| or later)?
gpl-3.0-or-later: gpl ?v?3( 0)? or later
gpl-2.0-or-later: gpl ?v?2( 0)? or later
gpl-3.0: gpl ?v?3( 0)?( only)?
gpl-2.0: gpl ?v?2( 0)?( only)?
gpl: (licensed|released|distributed|available) under (the )?(terms of the )?gpl
agpl: (licensed|released|distributed|available) under (the )?(terms of the )?agpl
lgpl: (licensed|released|distributed|available) under (the )?(terms of the )?lgpl
[apache]
apache-2.0: licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0: apache (software )?license (version |v)?2( 0)?
apache-1.1: apache (software )?license (version |v)?1 1
apache-1.0: apache (software )?license (version |v)?1 0
apache-2.0: www apache org licenses license 2 0
apache-2.0: apache 2 0( license)?
apache: apache software license
[mit]
mit: permission is hereby granted free of charge to any person obtaining a copy of this software .{0,300}to permit persons
mit-0: mit no attribution( license)?
mit: (licensed|released|distributed|available) under (the )?(terms of the )?mit( license)?
mit: the mit license( mit)?
mit: mit expat license
mit: opensource org licenses mit( license)?
mit: mit licensed
[permission is hereby granted]
mit: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
boost-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
unicode: permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
x11: permission is hereby granted free of charge .{0,900}x consortium
[permission to use]
isc: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose
ntp: permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted
[redistribution and use]
bsd-4-clause: redistribution and use in source and binary forms .{0,900}all advertising materials mentioning features
bsd-3-clause: redistribution and use in source and binary forms .{0,900}neither the name of
bsd-2-clause: redistribution and use in source and binary forms with or without modification are permitted
[bsd]
bsd-4-clause: (original |4 clause )bsd license
bsd-3-clause: (new|modified|revised|3 clause) bsd license
bsd-2-clause: (simplified|freebsd|2 clause) bsd license
bsd-3-clause: bsd 3 clause( license)?
bsd-2-clause: bsd 2 clause( license)?
bsd-4-clause: bsd 4 clause( license)?
0bsd: (zero clause|0 clause|free public) bsd( license)?
0bsd: 0bsd
bsd: (licensed|released|distributed|available) under (the |a )?bsd( style)?( license)?
bsd: bsd( style)? license
[cc]
cc-by-nc-nd-4.0: cc by nc nd 4 0
cc-by-nc-nd-3.0: cc by nc nd 3 0
cc-by-nc-nd: cc by nc nd
cc-by-nc-sa-4.0: cc by nc sa 4 0
cc-by-nc-sa-3.0: cc by nc sa 3 0
cc-by-nc-sa: cc by nc sa
cc-by-nc-4.0: cc by nc 4 0
cc-by-nc-3.0: cc by nc 3 0
cc-by-nc: cc by nc
cc-by-nd-4.0: cc by nd 4 0
cc-by-nd-3.0: cc by nd 3 0
cc-by-nd: cc by nd
cc-by-sa-4.0: cc by sa 4 0
cc-by-sa-3.0: cc by sa 3 0
cc-by-sa: cc by sa
cc-by-4.0: cc by 4 0
cc-by-3.0: cc by 3 0
cc-by-2.5: cc by 2 5
cc-by-2.0: cc by 2 0
cc0-1.0: cc0( 1 0)?( universal)?
cc0-1.0: cc zero
[creative commons]
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike
cc-by-nc: creative commons attribution non ?commercial
cc-by-nd: creative commons attribution no ?deriv(ative)?s
cc-by-sa: creative commons attribution share ?alike
cc-by-4.0: creative commons attribution 4 0
cc-by-3.0: creative commons attribution 3 0
cc-by-2.0: creative commons attribution 2 0
cc-by: creative commons attribution
cc0-1.0: creative commons (cc0|zero)
cc: creative commons licen[cs]e
[creativecommons]
cc0-1.0: creativecommons org publicdomain zero 1 0
cc-pdm: creativecommons org publicdomain mark 1 0
cc-by-nc-nd: creativecommons org licenses by nc nd( [1-4] [05])?
cc-by-nc-sa: creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc: creativecommons org licenses by nc( [1-4] [05])?
cc-by-nd: creativecommons org licenses by nd( [1-4] [05])?
cc-by-sa: creativecommons org licenses by sa( [1-4] [05])?
cc-by: creativecommons org licenses by( [1-4] [05])?
[mozilla]
mpl-2.0: subject to the terms of the mozilla public license v 2 0
mpl-2.0: mozilla public license (version |v )?2( 0)?
mpl-1.1: mozilla public license (version |v )?1 1
mpl-1.0: mozilla public license (version |v )?1 0
mpl: mozilla public license
[mpl]
mpl-2.0: mpl ?v?2( 0)?
mpl-1.1: mpl ?v?1 1
[eclipse]
epl-2.0: eclipse public license (version |v )?2( 0)?
epl-1.0: eclipse public license (version |v )?1( 0)?
edl-1.0: eclipse distribution license
epl: eclipse public license
[european union]
eupl-1.2: european union public licen[cs]e (version |v )?1 2
eupl-1.1: european union public licen[cs]e (version |v )?1 1
eupl: european union public licen[cs]e
[public licen]
cddl-1.1: common development and distribution public license (version )?1 1
cpl-1.0: common public license( version)? 1 0
ipl-1.0: ibm public license( version)? 1 0
lppl-1.3: latex project public license( version)? 1 3
lppl: latex project public license
sspl-1.0: server side public license( version)? 1
[public source licen]
apsl-2.0: apple public source license( version)? 2 0
[public licen]
osl-3.0: open software public license( version)? 3 0
qpl-1.0: q public license( version)? 1 0
spl-1.0: sun public license( version)? 1 0
npl-1.1: netscape public license( version)? 1 1
wtfpl: do what the fuck you want to public license
rpl-1.5: reciprocal public license( version)? 1 5
nasa: nasa open source agreement or public license
[development and distribution]
cddl-1.1: common development and distribution license (cddl )?(version )?1 1
cddl-1.0: common development and distribution license (cddl )?(version )?1 0
cddl: common development and distribution license
[artistic]
artistic-2.0: artistic license (version )?2( 0)?
artistic-1.0: artistic license (version )?1( 0)?
artistic: artistic license
[perl itself]
artistic: same terms as perl itself
[boost]
boost-1.0: boost software license( version)?( 1 0)?
[zlib]
zlib: zlib( libpng)? license
[this software is provided]
zlib: this software is provided as is without any express or implied warranty in no event will the authors be held liable
bsd: this software is provided by the copyright holders and contributors as is
unspecified: this software is provided as is
[unlicense]
unlicense: unlicense org
unlicense: the unlicense
[public domain]
unlicense: this is free and unencumbered software released into the public domain
public-domain: (released|placed|dedicated|donated|dedicate[sd]? (it|this work)) (in|into|to) the public domain
public-domain: (is|are) in the public domain
public-domain: public domain (dedication|mark|work)
pddl-1.0: open data commons public domain dedication and licen[cs]e
[open data]
odbl-1.0: open (data commons )?database licen[cs]e
odc-by-1.0: open data commons attribution licen[cs]e
ogdl: open data licen[cs]e
[database licen]
odbl-1.0: open database licen[cs]e
[government licen]
ogl-3.0: open government licen[cs]e (version |v)?3 0
ogl-2.0: open government licen[cs]e (version |v)?2 0
ogl: open government licen[cs]e
[font license]
ofl-1.1: sil open font license( version)?( 1 1)?
ofl-1.1: open font license
[ubuntu font]
ubuntu-font: ubuntu font licen[cs]e
[python]
psf-2.0: python software foundation license( version)?( 2)?
python-2.0: python license
[php]
php-3.01: php license( version)? 3 01
php: php license
[ruby]
ruby: ruby license
ruby: same terms as ruby
[openssl]
openssl: openssl( toolkit)? license
[isc]
isc: isc licen[cs]e
isc: under the isc
[academic free]
afl-3.0: academic free license( version)?( 3 0)?
[open software license]
osl-3.0: open software license( version)?( 3 0)?
[microsoft]
ms-pl: microsoft public license
ms-rl: microsoft reciprocal license
ms-eula: microsoft software license terms
[business source]
busl-1.1: business source license( version)?( 1 1)?
[elastic]
elastic-2.0: elastic license( version)?( 2 0)?
[commons clause]
commons-clause: commons clause( license condition)?
[responsible ai]
openrail-m: (creativeml )?open responsible ai license m
rail: responsible ai license
[openrail]
openrail: (creativeml |bigscience )?openrail( m)?
[community license]
community-model: [a-z]+( [0-9])?( [0-9])? community license( agreement)?
[spdx]
spdx-gpl: spdx license identifier gpl [123]( 0)?( only| or later)?
spdx-lgpl: spdx license identifier lgpl [23]( [01])?( only| or later)?
spdx-agpl: spdx license identifier agpl [13]( 0)?( only| or later)?
spdx-apache: spdx license identifier apache 2 0
spdx-mit: spdx license identifier mit
spdx-bsd: spdx license identifier bsd [234] clause
spdx-mpl: spdx license identifier mpl 2 0
spdx-isc: spdx license identifier isc
spdx-cc: spdx license identifier cc( by|0)
spdx-other: spdx license identifier [^ ]+
[rights reserved]
proprietary: (confidential|proprietary) .{0,60}all rights reserved
proprietary: all rights reserved .{0,60}(may not be|no part of this)
all-rights-reserved: all rights reserved
all-rights-reserved: alle rechte vorbehalten all rights reserved
[rechte vorbehalten]
all-rights-reserved: alle rechte vorbehalten
[droits]
all-rights-reserved: tous droits réservés
[derechos]
all-rights-reserved: todos los derechos reservados
[not be]
proprietary: (may|must) not be (reproduced|copied|redistributed|distributed) .{0,60}without (the )?(prior )?(written )?(permission|consent)
[non commercial]
non-commercial: for non commercial (use|purposes) only
non-commercial: (free )?for (personal and )?non commercial use
[personal use]
personal-use: for personal use only
[evaluation]
evaluation: for evaluation purposes only
[trade secret]
proprietary: (confidential and )?trade secrets? of
[freeware]
freeware: (this|the) (software|program) is freeware
freeware: distributed as freeware
[shareware]
shareware: (this|the) (software|program) is shareware
[copyleft]
copyleft: (is|under) (a )?copyleft( license)?
[licen]
unspecified: see (the )?(file )?licen[cs]e( txt| md)?( file)? for (more )?(details|information)
unspecified: licen[cs]ed under the terms (of|found in|described in) the licen[cs]e( file)?
[is governed by]
unspecified: use of this (software|work|file|source code) is governed by
[licen]
end-user: end user licen[cs]e agreement
dual: dual licen[cs]ed
royalty-free: royalty free licen[cs]e
"""
