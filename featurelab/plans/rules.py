"""Domain constants of the student feature jobs."""

from __future__ import annotations

# Profile rows that may carry a first-term label.
LABEL_PROFILE_RULES = {
    "profile_level": "UG",
    "profile_firstime_fulltime_ind": "Y",
    "profile_reporting_campus": "PWL",
}

# Grade rows that supply a first-term label: final institutional undergraduate GPA.
LABEL_GRADE_RULES = {
    "freeze_event": "TERM_END",
    "academic_study_value": "UG",
    "gpa_type": "I",
}

# Entering cohort of the school history job: first-time full-time beginners
# (B beginner, SB summer beginner) at the main campus.
COHORT_PROFILE_RULES = {
    "profile_level": "UG",
    "profile_reporting_campus": "PWL",
    "profile_admissions_population": ("B", "SB"),
    "profile_firstime_fulltime_ind": "Y",
}

# Term suffix of summer periods, left out of cohorts and term sequences.
SUMMER_SUFFIXES = ("30",)

# Institutional term-end grade rows.
INSTITUTIONAL_TERM_END = {"gpa_type": "I", "freeze_event": "TERM_END"}

# Codes that stand for an unknown high school.
UNKNOWN_SCHOOL_CODES = ("UNKHSC", "UNKHS1", "UNKHS2", "UNKHS3")

HIGH_SCHOOL_TYPE = "H"
CORE_SUBJECT = "CORE"

# A term GPA at or below this puts the student on probation.
PROBATION_CUT = 2.0

# Below-threshold label flags, each 1 when the GPA is under the cut.
THRESHOLD_FLAGS = {
    "gpa_225_ind": 2.25,
    "gpa_25_ind": 2.5,
    "gpa_275_ind": 2.75,
    "gpa_3_ind": 3.0,
    "gpa_325_ind": 3.25,
    "gpa_35_ind": 3.5,
    "gpa_375_ind": 3.75,
    "gpa_4_ind": 4.0,
}

# Prior-period means need strictly more than this many earlier students.
MIN_PRIOR_STUDENTS = 25

# Demographic indicator columns: output name -> (source column, exact value).
DEMOGRAPHIC_INDICATORS = {
    "citizenship_ind_n": ("citizenship_ind", "N"),
    "citizenship_ind_y": ("citizenship_ind", "Y"),
    "gender_m": ("gender", "M"),
    "gender_f": ("gender", "F"),
    "race_amind": ("reporting_ethnicity_code", "A"),
    "race_white": ("reporting_ethnicity_code", "B"),
    "race_black": ("reporting_ethnicity_code", "C"),
    "race_asian": ("reporting_ethnicity_code", "D"),
    "race_nathaw": ("reporting_ethnicity_code", "F"),
    "race_int": ("reporting_ethnicity_code", "I"),
    "race_2more": ("reporting_ethnicity_code", "X"),
    "race_hisplat": ("reporting_ethnicity_code", "Y"),
    "race_unk": ("reporting_ethnicity_code", "Z"),
}

# Key of a grade row version in term_gpa.
GRADE_KEY = ("person_uid", "academic_period", "gpa_type", "freeze_event", "academic_study_value")

LABEL_COLUMNS = (
    "person_uid",
    "puid",
    "profile_academic_period",
    "pk1",
    "first_term_term_gpa",
    "probation_ind",
    *THRESHOLD_FLAGS,
)
