"""Columns, codes and display labels of the published content-moderation statistics.

Each row represents ``count`` decisions that share all other attributes.
"""

# Known codes for each coded column, mapped to their display labels.
CODE_LABELS = {
    "automated_decision": {
        "AUTOMATED_DECISION_FULLY": "Fully automated",
        "AUTOMATED_DECISION_PARTIALLY": "Partially automated",
        "AUTOMATED_DECISION_NOT_AUTOMATED": "Not automated",
    },
    "decision_ground": {
        "DECISION_GROUND_INCOMPATIBLE_CONTENT": "Incompatible content",
        "DECISION_GROUND_ILLEGAL_CONTENT": "Illegal content",
    },
    "source_type": {
        "SOURCE_VOLUNTARY": "Voluntary detection",
        "SOURCE_TYPE_OTHER_NOTIFICATION": "Other notification",
        "SOURCE_ARTICLE_16": "Article 16 notice",
        "SOURCE_TRUSTED_FLAGGER": "Trusted flagger",
    },
    "decision_account": {
        "DECISION_ACCOUNT_TERMINATED": "Terminated",
        "DECISION_ACCOUNT_SUSPENDED": "Suspended",
    },
    "account_type": {
        "ACCOUNT_TYPE_BUSINESS": "Business account",
        "ACCOUNT_TYPE_PRIVATE": "Private account",
    },
}

# The category flags in column order, with their display labels. A decision should have exactly one.
CATEGORY_LABELS = {
    "statement_category_animal_welfare": "Animal welfare",
    "statement_category_data_protection_and_privacy_violations": "Data protection & privacy",
    "statement_category_illegal_or_harmful_speech": "Illegal or harmful speech",
    "statement_category_intellectual_property_infringements": "IP infringements",
    "statement_category_negative_effects_on_civic_discourse": "Civic discourse / elections",
    "statement_category_non_consensual_behaviour": "Non-consensual behaviour",
    "statement_category_pornography_or_sexualized_content": "Pornography / sexualized content",
    "statement_category_protection_of_minors": "Protection of minors",
    "statement_category_risk_for_public_security": "Risk for public security",
    "statement_category_scams_and_fraud": "Scams and fraud",
    "statement_category_self_harm": "Self-harm",
    "statement_category_scope_of_platform_service": "Scope of platform service",
    "statement_category_unsafe_and_illegal_products": "Unsafe / illegal products",
    "statement_category_violence": "Violence",
}

# The keyword flags in column order, without their prefix. A decision should have at most two.
_KEYWORDS = """
    animal_harm adult_sexual_material age_specific_restrictions_minors age_specific_restrictions
    biometric_data_breach child_sexual_abuse_material content_promoting_eating_disorders coordinated_harm
    copyright_infringement dangerous_toys data_falsification defamation design_infringement discrimination
    disinformation foreign_information_manipulation gender_based_violence geographic_indications_infringement
    geographical_requirements goods_services_not_permitted grooming_sexual_enticement_minors hate_speech
    human_exploitation human_trafficking illegal_organizations image_based_sexual_abuse
    impersonation_account_hijacking inauthentic_accounts inauthentic_listings inauthentic_user_reviews
    incitement_violence_hatred insufficient_information_traders language_requirements misinformation
    missing_processing_ground non_consensual_image_sharing non_consensual_items_deepfake nudity
    online_bullying_intimidation patent_infringement phishing pyramid_schemes regulated_goods_services
    right_to_be_forgotten risk_environmental_damage risk_public_health self_mutilation stalking suicide
    terrorist_content trade_secret_infringement trademark_infringement unlawful_sale_animals unsafe_challenges other
""".split()

# Display labels that override the default derived from the keyword name.
_KEYWORD_LABEL_OVERRIDES = {
    "age_specific_restrictions_minors": "Age restrictions: minors",
    "age_specific_restrictions": "Age restrictions",
    "content_promoting_eating_disorders": "Eating disorders",
    "gender_based_violence": "Gender-based violence",
    "goods_services_not_permitted": "Goods/services not permitted",
    "grooming_sexual_enticement_minors": "Grooming / sexual enticement of minors",
    "image_based_sexual_abuse": "Image-based sexual abuse",
    "impersonation_account_hijacking": "Impersonation / account hijacking",
    "incitement_violence_hatred": "Incitement to violence / hatred",
    "insufficient_information_traders": "Insufficient trader information",
    "non_consensual_image_sharing": "Non-consensual image sharing",
    "non_consensual_items_deepfake": "Non-consensual deepfake items",
    "online_bullying_intimidation": "Online bullying / intimidation",
    "regulated_goods_services": "Regulated goods/services",
    "risk_environmental_damage": "Environmental damage risk",
    "risk_public_health": "Public health risk",
    "self_mutilation": "Self-mutilation",
    "unlawful_sale_animals": "Unlawful sale of animals",
}

KEYWORD_LABELS = {
    f"keyword_{name}": _KEYWORD_LABEL_OVERRIDES.get(
        name, name.replace("_", " ").capitalize()
    )
    for name in _KEYWORDS
}

# Content counts as removed when either of these is true.
REMOVAL_FLAGS = (
    "decision_visibility_content_removed",
    "decision_visibility_content_disabled",
)

MODERATION_COLUMNS = {
    "platform_name": "string",
    "count": "bigint",
    **dict.fromkeys(["content_date", "application_date", "created_at"], "date"),
    **dict.fromkeys([*REMOVAL_FLAGS, "content_type_product"], "boolean"),
    **dict.fromkeys(CODE_LABELS, "string"),
    **dict.fromkeys([*CATEGORY_LABELS, *KEYWORD_LABELS], "boolean"),
}

# Alternative source column names, mapped to their canonical names.
COLUMN_ALIASES = {
    "statement_category_negative_effects_on_civic_discourse_or_elections": (
        "statement_category_negative_effects_on_civic_discourse"
    ),
}
