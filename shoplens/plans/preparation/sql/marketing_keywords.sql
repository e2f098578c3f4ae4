-- One row: the keywords in the order of their flags.
SELECT ['chính hãng', 'cao cấp', 'freeship', 'xịn', 'hot', 'giảm',
        'sale', 'tặng', 'combo', 'bảo hành', 'nhập khẩu', 'siêu rẻ'] AS keywords
