"""Gazetteers and context words used by the labelers. Entries are lowercase unless noted otherwise."""

# Common given names and family names of English, French, German and Spanish speakers.
GIVEN_NAMES = """
    alice ana andrea andreas andrew anna anne antonio barbara camille carlos carmen charles chloe christopher claire
    daniel david elena elizabeth emily emma francisco george hannah hans helen isabel jacques james jane javier jean
    jennifer jessica john jose josé joseph juan julia jürgen karen klaus laura linda lisa louis lucas luis manuel
    margaret maria maría marie mary matthew michael michel monika nathalie nicolas oliver olivia pablo patricia paul
    peter philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
"""
FAMILY_NAMES = """
    anderson becker bernard brown clark davies davis doe dubois dupont durand evans fernandez fernández fischer garcia
    garcía gonzalez gonzález harris hoffmann jackson johnson jones lee leroy lewis lopez lópez martin martinez martínez
    meyer miller moore moreau müller nguyen patel perez pérez robinson rodriguez rodríguez sanchez sánchez schmidt
    schneider smith taylor thompson wagner walker weber williams wilson wright
"""
# Words indicating that a capitalised phrase is not a person's name.
NON_PERSON_WORDS = """
    act airport association avenue bank bridge city college commons company corporation county department foundation
    general group hall hospital hotel inc institute international island lake licence license limited ltd museum
    national park public republic river road school software square states station street united university
"""
STREET_WORDS = "allee avenida avenue boulevard calle close court drive lane place road rue square strasse street way"
TOP_LEVEL_DOMAINS = "ca ch co com de edu es eu fr gov info io it net nl org uk us"
# API key prefixes of well-known services (case-sensitive).
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ github_pat_ hf_ pk_live_ sk_live_"

TITLES = "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sir"
# Sentence-initial words that often precede a name but are not part of it.
OPENERS = "ask call contact dear email from hello hi meet thanks the to with"

# Context words that typically precede each kind of PII.
POSITIVE_CONTEXT_WORDS = {
    "email": "contact e-mail email mail mailto write",
    "ip": "address client host ip login server",
    "card": "amex card credit debit mastercard payment visa",
    "phone": "call cell fax mobile phone tel telefon telephone",
    "local_number": "call cell fax mobile phone tel telefon telephone",
    "national_id": "insurance security ssn taxpayer",
    "address": "address deliver live lives resides ship",
    "credential": "api_key apikey auth bearer key passwd password pwd secret token",
    "name": f"{TITLES} dear name named regards signed sincerely",
}
# Context words that typically precede a non-PII number or code.
NEGATIVE_CONTEXT_WORDS = "build checksum commit hash invoice isbn md5 model order release revision serial sha1 sha256 sku version"


def any_word_pattern(words: str) -> str:
    """Build a regex that matches any word in a whitespace-separated list."""
    return f"(?:{'|'.join(words.split())})"
