"""Signatures of licenses: sentences of their texts, their notices and further names.

One signature a line: label, priority, keyword that the text must hold, and pattern over lower-case words joined
by single spaces (punctuation separates words). A sentence that only one license has outranks a shared one.
"""

SIGNATURES = r"""
apache-2.0 | 85 | apache | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | 84 | compliance | you may not use this file except in compliance with the license
apache-2.0 | 84 | contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-2.0 | 84 | contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable .{0,60}patent license
apache-2.0 | 83 | prominent | you must cause any modified files to carry prominent notices stating that you changed the files
apache-2.0 | 83 | notice | if the work includes a notice text file as part of its distribution
apache-2.0 | 82 | contribution | submission of contributions unless you explicitly state otherwise
apache-1.1 | 83 | apache | this product includes software developed by the apache software foundation
apache-1.1 | 83 | apache | products derived from this software may not be called apache
mit | 85 | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | 84 | deal | to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
mit | 82 | portions | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0 | 80 | mit | mit no attribution
x11 | 84 | consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
x11 | 83 | advertising | except as contained in this notice the names? of .{1,80}? shall not be used in advertising or otherwise to promote the sale
mit-modern | 80 | sublicense | permission to use copy modify sublicense and distribute this software
isc | 84 | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | 86 | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
isc | 80 | author | the software is provided as is and the author disclaims all warranties with regard to this software
hpnd | 82 | hereby | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
hpnd | 80 | publicity | not be used in advertising or publicity pertaining to distribution of the software without specific written prior permission
ntp | 81 | representations | makes no representations about the suitability of? ?this software for any purpose
bsd | 82 | retain | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd | 82 | reproduce | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd | 78 | exemplary | in no event shall .{1,120}? be liable for any direct indirect incidental special exemplary or consequential damages
bsd-3-clause | 84 | endorse | neither the names? of .{1,120}? may be used to endorse or promote products derived from this software without specific prior written permission
bsd-3-clause | 83 | endorse | the name of the author may not be used to endorse or promote products derived from this software
bsd-4-clause | 85 | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause-clear | 86 | patent | no express or implied licenses to any party s patent rights are granted by this license
bsd-2-clause-patent | 84 | contributor | subject to the terms and conditions of this license each copyright holder and contributor hereby grants
bsd-3-clause-no-nuclear | 86 | nuclear | not designed licensed or intended for use in the design construction operation or maintenance of any nuclear facility
gpl | 84 | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation
gpl-2.0-only | 87 | foundation | gnu general public license as published by the free software foundation version 2
gpl-3.0-only | 87 | foundation | gnu general public license as published by the free software foundation version 3
gpl-2.0-or-later | 88 | foundation | published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later | 88 | foundation | published by the free software foundation either version 3 of the license or at your option any later version
gpl | 80 | merchantability | without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license
gpl | 80 | received | you should have received a copy of the gnu general public license
gpl-2.0 | 83 | freedom | the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0 | 83 | freedom | the licenses for most software and other practical works are designed to take away your freedom
gpl-2.0 | 82 | activities | activities other than copying distribution and modification are not covered by this license
gpl-3.0 | 82 | convey | to convey a work means any kind of propagation that enables other parties to make or receive copies
gpl-3.0 | 82 | circumvention | protecting users legal rights from anti circumvention law
gpl-with-classpath-exception | 88 | linking | linking this library statically or dynamically with other modules is making a combined work based on this library
gpl-with-classpath-exception | 80 | classpath | classpath exception(?: 2 0)?
gpl-with-gcc-exception | 86 | runtime | gcc runtime library exception
gpl-with-bison-exception | 86 | bison | you may create a larger work that contains part or all of the bison parser skeleton
gpl-with-font-exception | 86 | font | if you create a document which uses this font and embed this font
lgpl | 84 | lesser | modify it under the terms of the gnu lesser general public license as published by the free software foundation
lgpl-2.0 | 84 | library | modify it under the terms of the gnu library general public license as published by the free software foundation
lgpl | 80 | lesser | you should have received a copy of the gnu lesser general public license
lgpl-2.1 | 83 | library | a program that contains no derivative of any portion of the library but is designed to work with the library
lgpl-3.0 | 83 | incorporates | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
agpl-3.0 | 84 | affero | modify it under the terms of the gnu affero general public license as published by the free software foundation
agpl-3.0 | 80 | affero | you should have received a copy of the gnu affero general public license
agpl-3.0 | 83 | remotely | your modified version must prominently offer all users interacting with it remotely through a computer network
agpl-1.0 | 84 | affero | affero general public license version 1
gfdl | 85 | invariant | with no invariant sections no front cover texts and no back cover texts
gfdl | 82 | documentation | copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | 86 | mozilla | this source code form is subject to the terms of the mozilla public license v ?2 0
mpl-2.0 | 83 | mpl | if a copy of the mpl was not distributed with this file you can obtain one
mpl-2.0-no-copyleft-exception | 86 | secondary | this source code form is incompatible with secondary licenses
mpl-1.1 | 85 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0 | 85 | mozilla | the contents of this file are subject to the mozilla public license version 1 0
npl-1.1 | 84 | netscape | the contents of this file are subject to the netscape public license
npl | 70 | netscape | netscape public license(?: version)?(?: 1 [01])?
epl-1.0 | 84 | eclipse | made available under the terms of the eclipse public license v ?1 0
epl-2.0 | 84 | eclipse | made available under the terms of the eclipse public license v ?2 0
epl | 82 | eclipse | the accompanying program is provided under the terms of this eclipse public license
edl-1.0 | 80 | eclipse | eclipse distribution license(?: version| v)?(?: ?1 0)?
cddl-1.0 | 84 | distribution | the contents of this file are subject to the terms of the common development and distribution license
cddl-1.1 | 86 | cddl | cddl(?: version| v)? 1 1
cddl | 70 | cddl | cddl(?: header| license)
cpl-1.0 | 84 | program | the accompanying program is provided under the terms of this common public license
ipl-1.0 | 80 | ibm | ibm public license(?: version)?(?: 1 0)?
spl-1.0 | 80 | sun | sun public license(?: version)?(?: 1 0)?
sissl | 80 | sun | sun industry standards source license
bcl | 80 | binary | (?:sun|oracle) (?:microsystems inc )?binary code license agreement
otn | 80 | oracle | oracle technology network license agreement
upl-1.0 | 80 | universal | universal permissive license(?: version| v)?(?: ?1 0)?
postgresql | 85 | agreement | without a written agreement is hereby granted provided that the above copyright notice and this paragraph and the following two paragraphs
postgresql | 80 | postgresql | postgresql licen[sc]e
ncsa | 85 | illinois | neither the names of .{1,120}? university of illinois .{1,80}? may be used to endorse
ncsa | 80 | ncsa | (?:university of illinois )?ncsa(?: open source)? licen[sc]e
sspl-1.0 | 86 | service | if you make the functionality of the program or a modified version available to third parties as a service
sspl-1.0 | 80 | server | server side public license(?: version| v)?(?: ?1)?
elastic-2.0 | 86 | hosted | you may not provide the software to third parties as a hosted or managed service
elastic-2.0 | 80 | elastic | elastic license(?: version| v)?(?: ?2 0)?
busl-1.1 | 85 | licensor | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
busl-1.1 | 80 | change | change date .{1,80}? change license
commons-clause | 86 | sell | the license does not grant to you the right to sell the software
commons-clause | 80 | commons | commons clause(?: license condition)?(?: version| v)?(?: ?1 0)?
polyform-noncommercial | 80 | polyform | polyform noncommercial license(?: 1 0 0)?
polyform-small-business | 80 | polyform | polyform small business license(?: 1 0 0)?
polyform-shield | 80 | polyform | polyform shield license(?: 1 0 0)?
polyform-strict | 80 | polyform | polyform strict license(?: 1 0 0)?
parity | 80 | parity | parity public license(?: 7 0 0)?
prosperity | 80 | prosperity | prosperity public license(?: 3 0 0)?
confluent-community | 80 | confluent | confluent community license(?: agreement)?
redis-source-available | 80 | redis | redis source available license(?: agreement)?
timescale | 80 | timescale | timescale license(?: agreement)?
cecill-2.1 | 84 | cecill | cecill(?: free software license agreement)?(?: version| v)? 2 1
cecill-2.0 | 84 | cecill | cecill(?: free software license agreement)?(?: version| v)? 2(?: 0)?
cecill-b | 84 | cecill | cecill b(?: free software)?(?: licen[sc]e)?
cecill-c | 84 | cecill | cecill c(?: free software)?(?: licen[sc]e)?
cecill | 70 | cecill | cecill(?: free software)? licen[sc]e
eupl-1.2 | 84 | eupl | licensed under the eupl(?: version)? 1 2
eupl | 70 | eupl | eupl(?: licen[sc]e)?
artistic-1.0 | 84 | intent | the intent of this document is to state the conditions under which a package may be copied
artistic-2.0 | 84 | package | this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
perl | 82 | perl | (?:you can redistribute it and or modify it )?under the same terms as perl itself
bsl-1.0 | 86 | boost | distributed under the boost software license version 1 0
bsl-1.0 | 84 | executable | unless such copies or derivative works are solely in the form of machine executable object code
zlib | 84 | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | 83 | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib-acknowledgement | 86 | acknowledg | an acknowledgment in the product documentation is required
libpng | 84 | libpng | libpng versions .{1,200}? are copyright
libpng | 80 | png | png reference library license(?: version 2)?
libtiff | 84 | silicon | the names of sam leffler and silicon graphics may not be used in any advertising
ijg | 85 | independent | this software is based in part on the work of the independent jpeg group
curl | 80 | curl | curl licen[sc]e
bzip2 | 84 | bzip2 | this program bzip2 the associated library libbzip2
info-zip | 84 | zip | info zip(?: licen[sc]e)?
openssl | 86 | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
ssleay | 86 | cryptographic | this product includes cryptographic software written by eric young
unlicense | 86 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 84 | anyone | anyone is free to copy modify publish use compile sell or distribute this software
wtfpl | 86 | want | do what the fuck you want to(?: public licen[sc]e)?
beerware | 86 | beer | if we meet some day and you think this stuff is worth it you can buy me a beer
beerware | 80 | beerware | beerware licen[sc]e
json | 86 | evil | the software shall be used for good not evil
fair | 82 | usage | usage of the works is permitted provided that this instrument is retained
cc0-1.0 | 85 | waived | waived all copyright and related or neighboring rights
cc0-1.0 | 84 | affirmer | affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cc0-1.0 | 82 | dedication | creative commons (?:public domain dedication|zero)
cc-by-4.0 | 85 | creative | this work is licensed under a creative commons attribution 4 0 international license
cc-by-3.0 | 85 | creative | this work is licensed under a creative commons attribution 3 0 unported license
cc-by-sa-4.0 | 85 | sharealike | creative commons attribution sharealike 4 0 international(?: public)? license
cc-by-sa-3.0 | 85 | sharealike | creative commons attribution sharealike 3 0 unported license
cc-by-nc-4.0 | 85 | noncommercial | creative commons attribution noncommercial 4 0 international(?: public)? license
cc-by-nc-sa-4.0 | 86 | noncommercial | creative commons attribution noncommercial sharealike 4 0 international(?: public)? license
cc-by-nc-nd-4.0 | 86 | noderivatives | creative commons attribution noncommercial noderivatives 4 0 international(?: public)? license
cc-by-nd-4.0 | 85 | noderivatives | creative commons attribution noderivatives 4 0 international(?: public)? license
cc | 80 | creative | some rights reserved .{0,40}creative commons
odbl | 86 | database | made available under the open database license
odbl | 80 | odbl | odbl(?: licen[sc]e)?(?: 1 0)?
pddl | 80 | public | open data commons public domain dedication and license
cdla-permissive | 80 | community | community data license agreement permissive(?: version)?(?: [12] 0)?
cdla-sharing | 80 | community | community data license agreement sharing(?: version)?(?: 1 0)?
ogl-uk | 82 | government | open government licen[sc]e(?: v)?(?: ?[123] 0)?
etalab-2.0 | 82 | ouverte | licence ouverte(?: open licence)?(?: version)?(?: 2 0)?
dl-de-by | 82 | datenlizenz | datenlizenz deutschland namensnennung(?: version)?(?: 2 0)?
ofl-1.1 | 85 | font | this font software is licensed under the sil open font license
ofl-1.1 | 84 | font | the font software may be sold as part of a larger software package but no copy of one or more of the font software typefaces may be sold by itself
bitstream-vera | 84 | vera | bitstream vera is a trademark of bitstream
ubuntu-font | 80 | ubuntu | ubuntu font licen[sc]e(?: version)?(?: 1 0)?
gust-font | 80 | gust | gust font license
lppl-1.3c | 85 | latex | distributed and or modified under the conditions of the latex project public license
lppl | 80 | latex | latex project public license(?: version)?(?: 1 [0-3][abc]?)?
psf | 85 | python | psf is making python available to licensee on an as is basis
psf | 83 | python | python software foundation license version 2
cnri-python | 83 | cnri | cnri (?:open source )?license agreement
php | 86 | php | this product includes php software freely available from
zend | 84 | zend | zend(?: engine)? licen[sc]e
ruby | 85 | bsdl | you can redistribute it and or modify it under either the terms of the .{0,20}bsdl
vim | 84 | vim | vim licen[sc]e
tcl | 85 | authors | the authors hereby grant permission to use copy modify distribute and license this software and its documentation for any purpose
w3c | 85 | w3c | w3c software (?:notice and )?(?:and document )?licen[sc]e
unicode | 85 | unicode | unicode(?: inc)? license agreement data files and software
unicode | 84 | unicode | obtaining a copy of the unicode data files and any associated documentation
icu | 80 | icu | icu license(?: icu 1 8 1 and later)?
ms-pl | 85 | governs | this license governs use of the accompanying software if you use the software you accept this license
ms-lpl | 80 | limited | microsoft limited public license
ms-eula | 80 | microsoft | microsoft software license terms
apsl-2.0 | 84 | apple | apple public source license(?: version)?(?: [12] [012])?
apple-sample-code | 82 | apple | apple grants you a personal non exclusive license
intel-simplified | 80 | intel | intel simplified software license
nvidia-eula | 80 | nvidia | nvidia(?: software| cuda toolkit)?(?: end user)? license agreement
llama-community | 84 | llama | llama(?: \d(?: \d)?)? community license agreement
openrail-m | 84 | rail | (?:creativeml |bigscience |bigcode )?open ?rail(?: m)?(?: licen[sc]e)?
gemma-terms | 82 | gemma | gemma terms of use
osl-3.0 | 84 | open | licensed under the open software license version 3 0
afl-3.0 | 84 | academic | licensed under the academic free license version 3 0
ecl-2.0 | 82 | educational | educational community license(?: version)?(?: [12] 0)?
nasa-1.3 | 82 | nasa | nasa open source agreement(?: version)?(?: 1 3)?
rpl-1.5 | 82 | reciprocal | reciprocal public license(?: version)?(?: 1 [15])?
qpl-1.0 | 82 | q | q public license(?: version)?(?: 1 0)?
sleepycat | 82 | sleepycat | sleepycat(?: software)?(?: product)? licen[sc]e
cpal-1.0 | 82 | attribution | common public attribution license(?: version)?(?: 1 0)?
mulanpsl-2.0 | 84 | mulan | mulan (?:permissive software license|psl)(?: version| v)?(?: ?[12])?
blueoak-1.0.0 | 84 | oak | blue oak model license(?: 1 0 0)?
hippocratic | 84 | hippocratic | hippocratic license(?: version)?(?: [123] [01])?
jpl-image | 78 | courtesy | courtesy nasa jpl caltech
mit | 90 | spdx | spdx license identifier mit
isc | 90 | spdx | spdx license identifier isc
zlib | 90 | spdx | spdx license identifier zlib
mpl-2.0 | 90 | spdx | spdx license identifier mpl 2 0
epl-2.0 | 90 | spdx | spdx license identifier epl 2 0
bsl-1.0 | 90 | spdx | spdx license identifier bsl 1 0
cddl-1.0 | 90 | spdx | spdx license identifier cddl 1 0
proprietary | 80 | unauthorized | unauthorized copying of this file via any medium is strictly prohibited
proprietary | 80 | trade | contains? (?:confidential information and )?trade secrets of
proprietary | 78 | reverse | you may not reverse engineer decompile or disassemble
proprietary | 78 | license | end user license agreement(?: eula)?
proprietary | 76 | reproduced | no part of this (?:publication|book|work|document) may be reproduced
personal-use | 76 | personal | for personal(?: and)? non ?commercial use only
evaluation | 76 | evaluation | for evaluation purposes only
"""
