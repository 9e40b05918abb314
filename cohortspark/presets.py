"""Rule sets of the cardiovascular cohort pipeline.

Every operator takes its rules as arguments; these presets are the values the
hospital pipeline uses. They are plain data so a user can copy and edit them.
"""

from __future__ import annotations

# Drug classes flagged on prescription lines: flag name -> lower-case keywords
# matched as substrings of the lower-cased drug text.
DRUG_CLASSES: dict[str, list[str]] = {
    "ACE_Inhibitors": ["lisinopril", "enalapril", "captopril", "ramipril"],
    "Beta_Blockers": ["metoprolol", "atenolol", "propranolol", "carvedilol"],
    "Statins": ["atorvastatin", "simvastatin", "rosuvastatin", "pravastatin"],
    "Anticoagulants": ["warfarin", "heparin", "apixaban", "rivaroxaban", "dabigatran"],
    "Diuretics": ["furosemide", "hydrochlorothiazide", "spironolactone"],
    "Calcium_Channel_Blockers": ["amlodipine", "diltiazem", "verapamil"],
}

# The 19 cardiovascular diagnosis buckets: ICD-9 three-digit ranges (inclusive)
# and ICD-10 three-character prefixes (a range such as I23-I25 lists I23, I24, I25).
DIAGNOSIS_BUCKETS: dict[str, dict[str, list]] = {
    "Acute_MI": {"icd9": [(410, 414)], "icd10": ["I21", "I22"]},
    "Ischemic_HD": {"icd9": [(414, 414)], "icd10": ["I20", "I23", "I24", "I25"]},
    "Heart_Failure": {"icd9": [(428, 428)], "icd10": ["I50"]},
    "Arrhythmia": {"icd9": [(426, 427)], "icd10": ["I47", "I48", "I49"]},
    "Hypertension": {"icd9": [(401, 405)], "icd10": ["I10", "I11", "I12", "I13", "I15"]},
    "Cerebrovascular": {"icd9": [(430, 438)],
                        "icd10": ["I60", "I61", "I62", "I63", "I64", "I65", "I66", "I67", "I68", "I69"]},
    "Peripheral_Vascular": {"icd9": [(443, 443)], "icd10": ["I70", "I71", "I72", "I73", "I74", "I77"]},
    "Pulmonary_Heart": {"icd9": [(415, 417)], "icd10": ["I26", "I27"]},
    "Valvular_HD": {"icd9": [(394, 397)], "icd10": ["I34", "I35", "I36", "I37", "I38", "I39"]},
    "Cardiomyopathy": {"icd9": [(425, 425)], "icd10": ["I42", "I43"]},
    "Endocarditis": {"icd9": [(421, 421)], "icd10": ["I33", "I38", "I39"]},
    "Pericardial": {"icd9": [(420, 420), (423, 423)], "icd10": ["I30", "I31", "I32"]},
    "Congenital_HD": {"icd9": [(745, 746)], "icd10": ["Q20", "Q21", "Q22", "Q23", "Q24", "Q25", "Q26"]},
    "Other_CVD": {"icd9": [(390, 398)], "icd10": ["I51", "I52"]},
    "Aortic_Disease": {"icd9": [(441, 441)], "icd10": ["I71"]},
    "Venous_Thrombo": {"icd9": [(453, 453)], "icd10": ["I80", "I81", "I82"]},
    "Arterial_Embolism": {"icd9": [(444, 444)], "icd10": ["I74"]},
    "Pulmonary_Embolism": {"icd9": [(415, 415)], "icd10": ["I26"]},
    "Other_Vascular": {"icd9": [(447, 448)], "icd10": ["I77", "I78", "I79"]},
}
BUCKETS: list[str] = list(DIAGNOSIS_BUCKETS)

# Lab signals with their normal range (low, high); None is an absent bound.
LAB_RANGES: dict[str, tuple[float | None, float | None]] = {
    "Hemoglobin": (12.0, None),
    "Hematocrit": (36.0, None),
    "WBC": (4.0, 11.0),
    "Platelet Count": (150.0, 450.0),
    "Sodium": (135.0, 145.0),
    "Potassium": (3.5, 5.0),
    "Chloride": (98.0, 107.0),
    "Calcium": (8.5, 10.5),
    "Magnesium": (1.7, 2.2),
    "Glucose": (70.0, 140.0),
    "INR": (None, 1.2),
    "PT": (None, 15.0),
    "aPTT": (None, 40.0),
    "Creatinine": (None, 1.3),
    "BUN": (None, 20.0),
    "Troponin": (None, 0.04),
    "CK-MB": (None, 5.0),
    "BNP": (None, 100.0),
    "NT-proBNP": (None, 125.0),
    "Lactate": (None, 2.0),
    "CRP": (None, 5.0),
}
LABS: list[str] = list(LAB_RANGES)

# Vital signs by their charted label, with normal range (low, high).
VITAL_RANGES: dict[str, tuple[float | None, float | None]] = {
    "Heart Rate": (50.0, 120.0),
    "Respiratory Rate": (12.0, 25.0),
    "SpO2": (90.0, None),
    "Temperature Celsius": (36.0, 38.0),
    "Non Invasive Blood Pressure systolic": (90.0, 180.0),
    "Non Invasive Blood Pressure diastolic": (50.0, 110.0),
    "Non Invasive Blood Pressure mean": (60.0, 120.0),
}
VITALS: list[str] = list(VITAL_RANGES)

# Short names the horizon model uses for the vitals.
VITAL_MODEL_NAMES: dict[str, str] = {
    "Heart Rate": "HeartRate",
    "Respiratory Rate": "RespiratoryRate",
    "SpO2": "SpO2",
    "Temperature Celsius": "Temperature",
    "Non Invasive Blood Pressure systolic": "SystolicBP",
    "Non Invasive Blood Pressure diastolic": "DiastolicBP",
    "Non Invasive Blood Pressure mean": "MeanBP",
}

# Labs kept for per-item statistics: all but aPTT, Calcium, BUN, CK-MB and CRP.
ITEM_STAT_LABS: list[str] = [lab for lab in LABS if lab not in ("aPTT", "Calcium", "BUN", "CK-MB", "CRP")]
# Trajectory signals: the item-statistics labs plus BUN, and five vitals.
TRAJECTORY_LABS: list[str] = ITEM_STAT_LABS + ["BUN"]
TRAJECTORY_VITALS: list[str] = [
    "Heart Rate", "Respiratory Rate", "SpO2", "Temperature Celsius", "Non Invasive Blood Pressure systolic",
]

# Abnormal-fraction rules of trajectories: label substring -> [(feature, side, bound)],
# side "below" is v < bound and "above" is v > bound.
FRACTION_RULES: list[tuple[str, list[tuple[str, str, float]]]] = [
    ("SpO2", [("time_below_90", "below", 90.0)]),
    ("Blood Pressure systolic", [("time_below_90", "below", 90.0)]),
    ("Temperature", [("time_above_38_5", "above", 38.5)]),
    ("Heart Rate", [("time_above_120", "above", 120.0)]),
    ("Glucose", [("time_above_180", "above", 180.0), ("time_below_70", "below", 70.0)]),
]
FRACTION_FEATURES: list[str] = [
    "time_below_90", "time_above_38_5", "time_above_120", "time_above_180", "time_below_70",
]

# Admission-level signals followed across a patient's admissions: model name -> summary column.
KINETIC_SIGNALS: dict[str, str] = {
    "Glucose": "Glucose_mean",
    "Creatinine": "Creatinine_mean",
    "Lactate": "Lactate_mean",
    "HeartRate": "Heart_Rate_mean",
    "SpO2": "SpO2_mean",
    "SystolicBP": "Non_Invasive_Blood_Pressure_systolic_mean",
}
# Inclusive burden rules of admission kinetics: model name -> (low, high); value <= low or >= high.
BURDEN_RULES: dict[str, tuple[float | None, float | None]] = {
    "SpO2": (90.0, None),
    "HeartRate": (None, 120.0),
    "SystolicBP": (90.0, None),
    "Glucose": (70.0, 180.0),
}

# Outcome events and horizons of the horizon model.
HORIZONS: dict[str, int] = {"24h": 24, "48h": 48, "7d": 7 * 24, "30d": 30 * 24}
EVENTS: list[str] = ["Acute_MI", "Heart_Failure", "Deterioration", "Discharge", "Death"]
# Marker thresholds (value >= threshold) that signal an event on an admission.
EVENT_MARKERS: dict[str, list[tuple[str, float]]] = {
    "Acute_MI": [("Troponin_mean", 0.04), ("CK_MB_mean", 5.0)],
    "Heart_Failure": [("BNP_mean", 100.0), ("NT_proBNP_mean", 125.0)],
}
# Escalation criteria of deterioration: (column, operator, value); a null column is false.
DETERIORATION_CRITERIA: list[tuple[str, str, float]] = [
    ("SpO2_abn_burden", ">", 0.5),
    ("HeartRate_abn_burden", ">", 0.5),
    ("SystolicBP_abn_burden", ">", 0.3),
    ("Lactate_mean", ">=", 2.0),
    ("Creatinine_delta", ">", 0.0),
    ("BUN_Creatinine_Ratio_delta", ">", 0.0),
    ("Glucose_mean", "glucose_extreme", 0.0),
]
DETERIORATION_MIN_SCORE = 2

# Diagnosis-group targets of the triage and diagnostic models (model grouping).
MODEL_GROUPS: list[list[str]] = [
    ["Acute_MI", "Ischemic_HD"],
    ["Arrhythmia"],
    ["Heart_Failure", "Cardiomyopathy"],
    ["Cerebrovascular"],
    ["Arterial_Embolism", "Peripheral_Vascular", "Pulmonary_Embolism", "Venous_Thrombo"],
    ["Valvular_HD", "Endocarditis", "Pericardial"],
    ["Congenital_HD", "Aortic_Disease", "Pulmonary_Heart"],
    ["Other_CVD", "Other_Vascular", "Hypertension"],
]
# Export grouping of the training-set exports: target name -> member buckets.
EXPORT_GROUPS: dict[str, list[str]] = {
    "Hypertension": ["Hypertension"],
    "IschemicHD": ["Ischemic_HD", "Acute_MI"],
    "PulmonaryHD": ["Pulmonary_Heart", "Pulmonary_Embolism"],
    "HF_Cardiomyopathy": ["Heart_Failure", "Cardiomyopathy"],
    "Arrhythmias": ["Arrhythmia"],
    "Cerebrovascular": ["Cerebrovascular"],
    "ArterialDiseases": ["Aortic_Disease", "Arterial_Embolism", "Peripheral_Vascular"],
    "OtherCirculatory": ["Valvular_HD", "Endocarditis", "Pericardial", "Congenital_HD", "Other_CVD",
                         "Venous_Thrombo", "Other_Vascular"],
}

# Heads of the scored diagnosis groups, in index order.
SCORE_HEADS: list[str] = [
    "coronary", "arrhythmia", "heart_failure", "cerebrovascular", "thromboembolic", "valvular",
    "structural", "vascular_other",
]

# Age bands: left-closed [low, high) with their names.
AGE_BANDS: list[tuple[float, float, str]] = [
    (0, 45, "<45"), (45, 65, "45-64"), (65, 75, "65-74"), (75, 85, "75-84"), (85, 120, "85+"),
]
# Race terms flagged as non-white by upper-case substring.
NON_WHITE_TERMS: list[str] = ["BLACK/AFRICAN AMERICAN", "ASIAN", "HISPANIC/LATINO", "OTHER",
                              "MULTI RACE ETHNICITY"]

CATEGORY_COLUMNS: list[str] = ["insurance", "marital_status", "race", "gender"]
ORDINAL_COLUMNS: list[str] = ["admission_type", "insurance", "marital_status", "race", "gender"]
EXPORT_FEATURES: list[str] = ["anchor_age", "n_drugs", "n_routes", *DRUG_CLASSES]

# Threshold grids, as the decimal points they name.
SWEEP_GRID: list[float] = [0.3, 0.4, 0.5, 0.6, 0.7]
F1_GRID: list[float] = [round(0.10 + 0.05 * i, 10) for i in range(11)]
FINE_GRID: list[float] = [round(0.05 + 0.01 * i, 10) for i in range(91)]

# Shard size of training-set exports.
SHARD_SIZE = 50_000
