"""Wording of common licence notices."""

#: Short notices as (label, words, key phrase that names the licence).
SHORT = [
    ("apache-2", "licensed under the apache license version 2.0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that", "source and binary forms"),
    ("cc-by", "licensed under the creative commons attribution 4.0 international license", "creative commons attribution 4"),
    ("cc-by-sa", "licensed under the creative commons attribution sharealike 4.0 international license", "creative commons attribution sharealike"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "distribute this software for any purpose"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2.0", "mozilla public license v 2"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released into the public domain"),
]

_GNU = """this program is free software you can redistribute it and or modify it under the terms of the gnu {kind} license
as published by the free software foundation either version {version} of the license or at your option any later version
this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty
of merchantability or fitness for a particular purpose see the gnu {kind} license for more details"""

#: Whole notices as (label, words, mandatory phrase). Licences may share the phrase.
WHOLE = [
    ("apache-2", """licensed under the apache license version 2.0 the license you may not use this file except in compliance
     with the license you may obtain a copy of the license at http www apache org licenses license 2.0 unless required by
     applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without
     warranties or conditions of any kind either express or implied see the license for the specific language governing
     permissions and limitations under the license""", "distributed on an as is basis"),
    ("bsd", """redistribution and use in source and binary forms with or without modification are permitted provided that the
     following conditions are met 1 redistributions of source code must retain the above copyright notice this list of
     conditions and the following disclaimer 2 redistributions in binary form must reproduce the above copyright notice this
     list of conditions and the following disclaimer in the documentation and or other materials provided with the
     distribution""", "must retain the above copyright notice"),
    ("gpl-2", _GNU.format(kind="general public", version=2), "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", _GNU.format(kind="general public", version=3), "gnu general public license as published by the free software foundation either version 3"),
    ("isc", """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
     provided that the above copyright notice and this permission notice appear in all copies the software is provided as is
     and the author disclaims all warranties with regard to this software including all implied warranties of merchantability
     and fitness in no event shall the author be liable for any special direct indirect or consequential damages or any
     damages whatsoever resulting from loss of use data or profits""", "disclaims all warranties with regard to this software"),
    ("lgpl-3", _GNU.format(kind="lesser general public", version=3), "gnu lesser general public license as published by the free software foundation either version 3"),
    ("mit", """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
     documentation files the software to deal in the software without restriction including without limitation the rights to
     use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the
     software is furnished to do so subject to the following conditions the above copyright notice and this permission notice
     shall be included in all copies or substantial portions of the software the software is provided as is without warranty
     of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular
     purpose and noninfringement""", "the software is provided as is"),
    ("mpl-2", """this source code form is subject to the terms of the mozilla public license v 2.0 if a copy of the mpl was not
     distributed with this file you can obtain one at http mozilla org mpl 2.0""", "terms of the mozilla public license"),
    ("unlicense", """this is free and unencumbered software released into the public domain anyone is free to copy modify publish
     use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial
     or non commercial and by any means in jurisdictions that recognize copyright laws the author or authors of this software
     dedicate any and all copyright interest in the software to the public domain we make this dedication for the benefit of
     the public at large and to the detriment of our heirs and successors we intend this dedication to be an overt act of
     relinquishment in perpetuity of all present and future rights to this software under copyright law the software is
     provided as is without warranty of any kind""", "the software is provided as is"),
    ("zlib", """this software is provided as is without any express or implied warranty in no event will the authors be held liable
     for any damages arising from the use of this software permission is granted to anyone to use this software for any purpose
     including commercial applications and to alter it and redistribute it freely subject to the following restrictions the
     origin of this software must not be misrepresented you must not claim that you wrote the original software altered source
     versions must be plainly marked as such""", "must not be misrepresented"),
]
