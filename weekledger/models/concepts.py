"""Language-independent concept extraction and root cause patterns for error messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common error message concepts and their synonyms in English, German, French, Spanish and Chinese.
CONCEPT_SYNONYMS = {
    "memory": "oom heap speicher arbeitsspeicher mémoire memoria 内存",
    "disk": "festplatte datenträger disque disco 磁盘",
    "space": "speicherplatz espace espacio 空间",
    "full": "voll plein pleine lleno llena 已满",
    "file": "files datei fichier archivo 文件",
    "save": "saving speichern enregistrer guardar 保存",
    "timeout": "timed deadline zeitüberschreitung délai 超时",
    "denied": "forbidden unauthorized unauthorised verweigert interdit denegado 拒绝访问",
    "access": "zugriff accès acceso",
    "refused": "abgelehnt refusé refusée rechazada",
    "quota": "throttled kontingent cuota 配额",
    "connection": "socket unreachable verbindung connexion conexión 连接",
    "dependency": "dependencies abhängigkeit dépendance dependencia 依赖",
    "missing": "found gefunden fehlt introuvable encontrado encontrada 未找到",
    "user": "benutzer utilisateur usuario 用户",
    "parse": "parsing syntax syntaxfehler syntaxe sintaxis 解析 语法",
    "invalid": "bad illegal ungültig ungültiger invalide inválido 无效",
    "value": "argument wert valeur valor",
    "build": "compile compilation kompilierung compilación 构建 编译",
    "transformation": "conversion umwandlung transformación 变换 转换",
}

# Words in the same languages that carry no information about the cause.
STOP_WORDS = (
    "a an the is are was has have been be to of in on at by for with while after your "
    "error exception failed failure cannot could not no "
    "der die das ein eine ist im beim nach von nicht kein keine fehler fehlgeschlagen "
    "le la les l un une est de du d erreur échec impossible el los es está al en se"
).split()

# Known causes, most specific first, each mapped to a regex over a message's sorted concepts.
GLOSSARY = {
    "out of memory": r"\bmemory\b",
    "disk full": r"\bdisk\b.*\b(full|space)\b|\b(left|mehr)\b.*\bspace\b",
    "timeout": r"\btimeout\b",
    "access denied": r"\bdenied\b|\baccess\b.*\brefused\b",
    "quota used up": r"\bquota\b|\blimit\b.*\brate\b",
    "network failure": r"\bconnection\b",
    "missing dependency": r"\bdependency\b|\bmissing\b.*\b(module|package)\b",
    "unreadable source": r"\bparse\b|\btoken\b.*\bunexpected\b",
    "invalid value": r"\binvalid\b.*\bvalue\b",
    "build failure": r"\bbuild\b",
    "transformation failure": r"\btransformation\b",
}


def extract_concepts(message: Column) -> Column:
    """Normalise a lowercase message to a sorted, space-separated string of distinct tokens.

    Stop words are removed and synonyms are mapped to their concept. Chinese has no spaces, so it
    is tokenised by character, except for the listed synonyms.
    """
    synonyms = [
        (word, concept)
        for concept, words in CONCEPT_SYNONYMS.items()
        for word in words.split()
    ]
    chinese_pattern = "|".join(word for word, _ in synonyms if word >= "一")
    token_pattern = rf"{chinese_pattern}|\p{{IsHan}}|[\p{{L}}\p{{M}}&&\P{{IsHan}}]++"
    concept_map = F.str_to_map(F.lit(",".join(map(":".join, synonyms))))
    tokens = F.array_except(
        F.regexp_extract_all(message, F.lit(token_pattern), 0),
        F.split(F.lit(" ".join(STOP_WORDS)), " "),
    )
    normalised_tokens = F.transform(
        tokens, lambda token: F.coalesce(concept_map[token], token)
    )
    return F.array_join(F.sort_array(F.array_distinct(normalised_tokens)), " ")
