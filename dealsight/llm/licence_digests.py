"""Digests of the canonical forms of full licence texts, some also without their appendix."""

# Licence names (SPDX identifiers) digests as ``licences.digest`` makes them, and letters as of ``licences.telling``.
KNOWN_DIGESTS = [
    ("Apache-2.0", "c67e5ae357c410d6b5a270c0a2c6d99cd36b56fb5fbdb8908f4273668fd03fda", "licen"),
    ("Apache-2.0", "589e9c1143eca6b4d32216152b7a593f1c83014bfeeeed70b0baf5cd483890a4", "licen"),
    ("Apache-2.0", "a8505029d75beac8c4d649fa567a5655dc96f4dcc254e6b59be756b07190aede", "licen"),
    ("Apache-2.0", "de4f2e909b880fd9690c9f42db128cebb368b9f72982a46006826b10fbb22af0", "licen"),
    ("Artistic-1.0-Perl", "e963bc30f4d3c45f45030c34409ee37315564625649c1394e32bb5ddd99e01b2", "licen"),
    ("BSD-3-Clause", "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651", "redistributions"),
    ("CC0-1.0", "edfcae7e301ff2624e2aa67f2bb0171018ce8aa6befdf1154ec830eb85592f3d", "licen"),
    ("GFDL-1.2-only", "d93b19c1e34f7984812ff256cc3d078a41402868adad649acf0a4eb676ce4eb3", "licen"),
    ("GFDL-1.3-only", "14c2e46036009086eb689dcff2cadd9aed2681fefd42f7128117d825638b182d", "licen"),
    ("GPL-1.0-only", "c99c820668a8e870b9ab2d3fde5095f0fc8d8fce7728a0dac7c485018d22649e", "licen"),
    ("GPL-1.0-only", "ae5d2ab6f0f0f9507e89deea86ac06bed22205f840c80316d04c2cf1c73f251d", "licen"),
    ("GPL-2.0-only", "d1fa61212ae86f10c1b0ea5c8db2b3512d73899ca35873143cc967722492e2b6", "licen"),
    ("GPL-2.0-only", "1e95e2d233ff8561dbfd49ec57a5544482a8cc2f9016994498703cf747ecfce1", "licen"),
    ("GPL-3.0-only", "d128a63dfb027972d589320d91d2fc78af703dbe35b29c976199d39f70eee542", "licen"),
    ("GPL-3.0-only", "7070b32ed743efe8b6d87440c2d569e09fb7f02087bd1253d2bc36353aeae588", "licen"),
    ("LGPL-2.0-only", "a888d77e6cc8e53e11ee3ed23bccf3baaabdb48b46cd0cd50afaae864da4e6b3", "licen"),
    ("LGPL-2.0-only", "ee00b0b43667799dc552a96dce9a9ff56093ac70d61c154d972f50660201f887", "licen"),
    ("LGPL-2.1-only", "f8b1d38ac8ea665fe831af3585b7a2308e9b913f9b67be6f8b9716d7bb485690", "licen"),
    ("LGPL-2.1-only", "148e6979390d985bdd83fe6868101f4c9960e9978dac9c2c3175ea129fdad619", "licen"),
    ("LGPL-3.0-only", "b9d017245d5b6307f6fc2b6dc02be9744eb7e632f313cf7b809a2cd3996db0f6", "licen"),
    ("MPL-1.1", "2f9c7a9e773b268a79e1846826a95cfd34e66d28b0704155aa643d8af313995c", "licen"),
    ("MPL-2.0", "c80b2963f6b690f842e49ab0d37fc50e80b1fc143a2d5044564c1ee1e03b4252", "licen"),
    ("CC-BY-SA-4.0", "60a0a9454e5aa097f3512d033eb6b19e57b170282784bfe6934c2b779ac9f95c", "licen"),
    ("GPL-2.0-only", "c8b9c3e4914ea34ceda5265b5fd496296aa70ff81d2676110693d1a0589e8eb2", "licen"),
    ("GPL-2.0-only", "c108fab015a06f53716b589cbddef6492fe1d668868e12210a26a4ac6edd1b43", "licen"),
    ("GPL-3.0-only", "064057191ce24688420541d05b1010beb775ec919db308df762a6a1184a6625c", "licen"),
    ("OFL-1.1", "ca20dd2daf6f06f3a67155ed127401c9274169ddc52a4bb9164dafe361cb2eec", "licen"),
    ("NCSA", "bb6c44416437f5ab412ca9d762d4bdae1dc4e6a9c5afc9ac0965eb5e57b4e055", "licen"),
    ("Unicode-3.0", "53113a39b79251016cf92b8348f303cee44e4faee1f232536754abc669dd32c8", "licen"),
]
