-- The top level of the Universal Decimal Classification.
FROM (VALUES
    ('0', 'Science and Knowledge. Computer Science'),
    ('1', 'Philosophy. Psychology'),
    ('2', 'Religion. Theology'),
    ('3', 'Social Sciences'),
    ('5', 'Mathematics. Natural Sciences'),
    ('6', 'Applied Sciences. Medicine. Technology'),
    ('7', 'The Arts. Recreation. Entertainment. Sport'),
    ('8', 'Language. Linguistics. Literature'),
    ('9', 'Geography. Biography. History')) AS classes(udc_code, udc_name)
