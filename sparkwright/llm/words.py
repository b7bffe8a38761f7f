"""Frequent function words of the supported languages."""

STOP_WORDS = {
    "en": ("the of and to a in is it that for was on as with be by at this from or are an not but they his her you "
           "have which had were been their one all we can has there").split(),
    "de": ("der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus "
           "er hat dass sie nach wird bei einer um am sind noch wie einem über einen so").split(),
    "fr": ("de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont la mais "
           "avec ou son lui nous aux cette ses leur elle été même").split(),
    "es": ("de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si "
           "sin sobre este ya entre cuando todo esta ser son").split(),
}

ALL_STOP_WORDS = frozenset(word for words in STOP_WORDS.values() for word in words)
