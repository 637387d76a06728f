"""Default calling codes, used until a custom list is published to the warehouse."""

# Columns: country name, ISO 3166 code, ITU-T E.164 calling code, regex for valid national number lengths.
DEFAULT_CALLING_CODES = (
    ("United States and Canada", "US", 1, r"^[2-9]\d{9}$"),
    ("Russia and Kazakhstan", "RU", 7, r"^\d{10}$"),
    ("Egypt", "EG", 20, r"^\d{8,10}$"),
    ("South Africa", "ZA", 27, r"^\d{9}$"),
    ("Greece", "GR", 30, r"^\d{10}$"),
    ("Netherlands", "NL", 31, r"^\d{9}$"),
    ("Belgium", "BE", 32, r"^\d{8,9}$"),
    ("France", "FR", 33, r"^\d{9}$"),
    ("Spain", "ES", 34, r"^\d{9}$"),
    ("Italy", "IT", 39, r"^\d{6,11}$"),
    ("Switzerland", "CH", 41, r"^\d{9}$"),
    ("Austria", "AT", 43, r"^\d{4,13}$"),
    ("United Kingdom", "GB", 44, r"^\d{9,10}$"),
    ("Denmark", "DK", 45, r"^\d{8}$"),
    ("Sweden", "SE", 46, r"^\d{7,9}$"),
    ("Norway", "NO", 47, r"^\d{8}$"),
    ("Poland", "PL", 48, r"^\d{9}$"),
    ("Germany", "DE", 49, r"^\d{6,13}$"),
    ("Peru", "PE", 51, r"^\d{8,9}$"),
    ("Mexico", "MX", 52, r"^\d{10}$"),
    ("Argentina", "AR", 54, r"^9?\d{10}$"),
    ("Brazil", "BR", 55, r"^\d{10,11}$"),
    ("Chile", "CL", 56, r"^\d{9}$"),
    ("Colombia", "CO", 57, r"^\d{10}$"),
    ("Malaysia", "MY", 60, r"^\d{8,10}$"),
    ("Australia", "AU", 61, r"^\d{9}$"),
    ("Indonesia", "ID", 62, r"^\d{8,12}$"),
    ("Philippines", "PH", 63, r"^\d{9,10}$"),
    ("New Zealand", "NZ", 64, r"^\d{8,10}$"),
    ("Singapore", "SG", 65, r"^\d{8}$"),
    ("Thailand", "TH", 66, r"^\d{8,9}$"),
    ("Japan", "JP", 81, r"^\d{9,10}$"),
    ("South Korea", "KR", 82, r"^\d{8,10}$"),
    ("Vietnam", "VN", 84, r"^\d{9,10}$"),
    ("China", "CN", 86, r"^\d{10,11}$"),
    ("Turkey", "TR", 90, r"^\d{10}$"),
    ("India", "IN", 91, r"^\d{10}$"),
    ("Pakistan", "PK", 92, r"^\d{9,10}$"),
    ("Morocco", "MA", 212, r"^\d{9}$"),
    ("Algeria", "DZ", 213, r"^\d{8,9}$"),
    ("Tunisia", "TN", 216, r"^\d{8}$"),
    ("Nigeria", "NG", 234, r"^\d{8,10}$"),
    ("Kenya", "KE", 254, r"^\d{9}$"),
    ("Portugal", "PT", 351, r"^\d{9}$"),
    ("Ireland", "IE", 353, r"^\d{7,9}$"),
    ("Finland", "FI", 358, r"^\d{5,12}$"),
    ("Ukraine", "UA", 380, r"^\d{9}$"),
    ("Czechia", "CZ", 420, r"^\d{9}$"),
    ("Bangladesh", "BD", 880, r"^\d{8,10}$"),
    ("Lebanon", "LB", 961, r"^\d{7,8}$"),
    ("Jordan", "JO", 962, r"^\d{8,9}$"),
    ("Kuwait", "KW", 965, r"^\d{8}$"),
    ("Saudi Arabia", "SA", 966, r"^\d{9}$"),
    ("Oman", "OM", 968, r"^\d{8}$"),
    ("United Arab Emirates", "AE", 971, r"^\d{8,9}$"),
    ("Israel", "IL", 972, r"^\d{8,9}$"),
    ("Bahrain", "BH", 973, r"^\d{8}$"),
    ("Qatar", "QA", 974, r"^\d{8}$"),
)
