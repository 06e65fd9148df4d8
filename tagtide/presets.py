"""Default settings and the cohorts (named lists of tags) used by the standard reports."""

# Ranking and cleaning defaults.
TOP_K = 20
YEAR_MIN = 2008
YEAR_MAX = 2024
MIN_COUNT = 10

# Strings that pandas parses as NA; cleaning treats a tag matching any of them as missing.
MISSING_VALUE_WORDS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The subset that can occur as extracted tags, which are always lowercase and non-empty.
MISSING_VALUE_TAGS = tuple(word for word in MISSING_VALUE_WORDS if word.islower())

# Cohorts for the ecosystem report.
CORE_LANGUAGES = ("python", "java", "javascript", "php", "c#")
FRONTEND = ("reactjs", "angularjs", "vue.js")
MOBILE = ("android", "ios", "kotlin", "swift", "flutter")
ECOSYSTEM_COHORTS = {
    "core_languages": CORE_LANGUAGES,
    "frontend": FRONTEND,
    "mobile": MOBILE,
}

# Cohorts for the AI adoption report.
AI_CORE = (
    "machine-learning",
    "deep-learning",
    "neural-network",
    "data-science",
    "nlp",
    "computer-vision",
)
AI_PYTHON_STACK = ("tensorflow", "keras", "pytorch", "scikit-learn", "numpy", "pandas")
AI_LLM = (
    "chatgpt",
    "gpt",
    "gpt-3",
    "gpt-4",
    "openai-api",
    "llm",
    "langchain",
    "huggingface-transformers",
)
AI_COHORTS = {"ai_core": AI_CORE, "ai_python_stack": AI_PYTHON_STACK, "ai_llm": AI_LLM}
AI_ALL = AI_CORE + AI_PYTHON_STACK + AI_LLM
ML_FRAMEWORKS = ("tensorflow", "keras", "pytorch", "scikit-learn")
TF_VS_PYTORCH = ("tensorflow", "pytorch")
PYTHON_RELATED = ("python", *AI_PYTHON_STACK)
