"""Rule dictionaries used by the cleaning and classification steps.

The values are domain data (term lists, alias tables, country names).  Order
matters wherever a rule says "first match" or "last match".
"""

from __future__ import annotations

# Survey header aliases per common field, tried in this order.
SURVEY_HEADER_ALIASES: list[tuple[str, list[str]]] = [
    ("country", ["Country"]),
    ("age", ["Age"]),
    ("developer_type", ["DevType", "DeveloperType", "JobRoleInterest"]),
    ("education_level", ["EdLevel", "FormalEducation", "EducationLevel"]),
    ("salary_usd", ["ConvertedCompYearly", "ConvertedComp", "ConvertedSalary", "CompTotal"]),
    ("languages_worked", ["LanguageHaveWorkedWith", "LanguageWorkedWith", "LanguagesWorkedWith"]),
    ("languages_want", ["LanguageWantToWorkWith", "LanguageDesireNextYear"]),
    ("databases_worked", ["DatabaseHaveWorkedWith", "DatabaseWorkedWith"]),
    ("platforms_worked", ["PlatformHaveWorkedWith", "PlatformWorkedWith"]),
    ("webframes_worked", ["WebframeHaveWorkedWith", "WebFrameWorkedWith", "FrameworkWorkedWith"]),
    ("tools_tech_worked", ["ToolsTechHaveWorkedWith", "ToolsTechWorkedWith"]),
    ("main_branch", ["MainBranch", "Hobbyist"]),
]
SURVEY_REQUIRED_FIELDS = ["country", "developer_type", "languages_worked"]

# Technology terms searched for in job-page text, in alphabetical order.
TECH_VOCABULARY = [
    "angular", "ansible", "apache", "aws", "azure", "bootstrap", "c#", "c++", "cassandra",
    "clojure", "dart", "django", "docker", "dynamodb", "elasticsearch", "express", "firebase",
    "flask", "gcp", "github", "gitlab", "go", "hadoop", "haskell", "heroku", "java",
    "javascript", "jenkins", "jquery", "kafka", "kotlin", "kubernetes", "laravel", "linux",
    "lua", "mariadb", "matlab", "matplotlib", "mongodb", "mysql", "netlify", "nextjs", "nginx",
    "node.js", "nodejs", "numpy", "nuxt", "oracle", "pandas", "perl", "php", "postgresql",
    "python", "pytorch", "rabbitmq", "rails", "react", "redis", "ruby", "rust", "scala",
    "scikit-learn", "spark", "spring", "sqlite", "svelte", "swift", "tailwind", "tensorflow",
    "terraform", "typescript", "ubuntu", "vagrant", "vercel", "vue",
]

# Whole-item technology aliases applied to posting technology lists.
TECH_ALIASES = {
    "js": "javascript", "ts": "typescript", "c#": "csharp", "c++": "cpp",
    "node.js": "nodejs", "k8s": "kubernetes",
}

# Preferred primary technologies of a posting, first present wins.
PRIMARY_TECH_PRIORITY = ["python", "javascript", "java", "csharp", "cpp", "php", "ruby", "go", "rust"]

# Job-title categories as (regex, label); the LAST matching rule wins.
TITLE_CATEGORIES = [
    (r"software\s+engineer", "Software Engineer"),
    (r"software\s+developer", "Software Developer"),
    (r"full[\s-]*stack", "Full Stack Developer"),
    (r"front[\s-]*end", "Frontend Developer"),
    (r"back[\s-]*end", "Backend Developer"),
    (r"data\s+scientist", "Data Scientist"),
    (r"data\s+engineer", "Data Engineer"),
    (r"devops", "DevOps Engineer"),
    (r"systems?\s+engineer", "Systems Engineer"),
    (r"security.*engineer", "Security Engineer"),
    (r"ml.*engineer|machine\s+learning", "ML Engineer"),
    (r"business\s+analyst", "Business Analyst"),
]

# Legal-form suffixes removed from the end of company names.
COMPANY_SUFFIXES = ["Ltd", "Limited", "Inc", "Corp", "Corporation", "GmbH", "S.A.", "B.V."]

# Posting locations: country names searched as substrings, first hit wins.
POSTING_COUNTRY_NAMES = [
    ("netherlands", "NL"), ("germany", "DE"), ("france", "FR"), ("united kingdom", "GB"),
    ("uk", "GB"), ("spain", "ES"), ("italy", "IT"), ("belgium", "BE"), ("austria", "AT"),
    ("switzerland", "CH"), ("poland", "PL"), ("czech republic", "CZ"), ("hungary", "HU"),
    ("slovakia", "SK"), ("slovenia", "SI"), ("croatia", "HR"), ("bulgaria", "BG"),
    ("romania", "RO"), ("greece", "GR"), ("portugal", "PT"), ("ireland", "IE"),
    ("denmark", "DK"), ("sweden", "SE"), ("norway", "NO"), ("finland", "FI"),
    ("estonia", "EE"), ("latvia", "LV"), ("lithuania", "LT"), ("malta", "MT"),
    ("cyprus", "CY"), ("luxembourg", "LU"),
]

# Remote-job feed locations: exact name, then first substring hit.
REMOTE_COUNTRY_NAMES = [
    ("austria", "at"), ("belgium", "be"), ("bulgaria", "bg"), ("croatia", "hr"),
    ("cyprus", "cy"), ("czechia", "cz"), ("czech republic", "cz"), ("denmark", "dk"),
    ("estonia", "ee"), ("finland", "fi"), ("france", "fr"), ("germany", "de"),
    ("greece", "gr"), ("hungary", "hu"), ("ireland", "ie"), ("italy", "it"),
    ("latvia", "lv"), ("lithuania", "lt"), ("netherlands", "nl"), ("norway", "no"),
    ("poland", "pl"), ("portugal", "pt"), ("romania", "ro"), ("serbia", "rs"),
    ("slovakia", "sk"), ("slovenia", "si"), ("spain", "es"), ("sweden", "se"),
    ("switzerland", "ch"), ("uk", "gb"), ("united kingdom", "gb"), ("great britain", "gb"),
    ("england", "gb"), ("scotland", "gb"), ("wales", "gb"), ("northern ireland", "gb"),
]

# French country labels of the salary feed to upper-case codes.
SALARY_COUNTRY_LABELS = {
    "Autriche": "AT", "Belgique": "BE", "Suisse": "CH", "Allemagne": "DE", "Espagne": "ES",
    "France": "FR", "Royaume-Uni": "GB", "Italie": "IT", "Pays-Bas": "NL", "Pologne": "PL",
}

# Survey country spellings folded to one name.
SURVEY_COUNTRY_ALIASES = {
    "United States of America": "United States",
    "USA": "United States",
    "UK": "United Kingdom",
    "United Kingdom of Great Britain and Northern Ireland": "United Kingdom",
}

# Posting seniority labels, matched on the whole lower-cased value.
SENIORITY_ALIASES = {
    "senior": "senior", "lead": "senior", "principal": "senior", "staff": "senior",
    "junior": "junior", "entry": "junior", "graduate": "junior",
    "intern": "internship", "internship": "internship", "trainee": "internship",
    "mid-level": "mid_level", "mid_level": "mid_level", "midlevel": "mid_level",
}

# Survey developer roles, exact and case-sensitive.
SURVEY_ROLE_ALIASES = {
    "Full-stack developer": "fullstack",
    "Backend developer": "backend",
    "Frontend developer": "frontend",
    "Data scientist or machine learning specialist": "data_scientist",
    "DevOps specialist": "devops",
    "Mobile developer": "mobile",
    "Data engineer": "data_engineer",
    "Software Engineer": "software_engineer",
    "Engineering manager": "engineering_manager",
}

# Survey education labels as (regex, label); the LAST matching rule wins.
EDUCATION_PATTERNS = [
    (r"bachelor", "bachelor"),
    (r"master", "master"),
    (r"phd|doctorate", "phd"),
    (r"associate", "associate"),
    (r"high school|secondary", "high_school"),
    (r"bootcamp", "bootcamp"),
    (r"self.*taught|autodidact", "self_taught"),
]

# Warehouse technology classes: (category, type, lower-case names).
GOLD_TECH_CLASSES = [
    ("Programming Language", "language", ["c++", "go", "java", "javascript", "php", "python", "ruby", "rust"]),
    ("Framework", "framework", ["angular", "django", "flask", "react", "spring", "vue"]),
    ("Database", "database", ["mongodb", "mysql", "postgresql", "redis"]),
    ("Cloud/DevOps", "cloud", ["aws", "azure", "docker", "gcp", "kubernetes"]),
]

# Search-interest technology categories used by the technology report.
TRENDS_TECH_CATEGORIES = {
    "programming_languages": ["c#", "c++", "go", "java", "javascript", "kotlin", "python",
                              "rust", "swift", "typescript"],
    "frameworks": ["angular", "django", "express", "laravel", "react", "spring", "vue"],
    "databases": ["elasticsearch", "mongodb", "mysql", "postgresql", "redis"],
    "cloud_platforms": ["aws", "azure", "docker", "gcp", "kubernetes"],
    "tools": ["ansible", "git", "jenkins", "terraform"],
}

# Country names of the warehouse country dimension.
GOLD_COUNTRY_NAMES = {
    "FR": "France", "DE": "Germany", "UK": "United Kingdom", "GB": "United Kingdom",
    "NL": "Netherlands", "ES": "Spain", "IT": "Italy", "AT": "Austria",
}

# Constant data-source dimension: (name, type, description).
DATA_SOURCES = [
    ("trends_silver", "trends", "Daily search interest per technology keyword and country"),
    ("stackoverflow_survey_silver", "survey", "Yearly developer survey answers"),
    ("adzuna_jobs_silver", "job_board", "Monthly average advertised salaries per country"),
    ("github_repos_silver", "repository", "Code repositories found per technology"),
    ("eurotechjobs_silver", "job_board", "Technology job postings from a European job board"),
]
