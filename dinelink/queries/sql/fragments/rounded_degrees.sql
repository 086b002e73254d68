-- `degrees` rounded from its shortest decimal form to four decimals.
round(degrees::VARCHAR::DECIMAL(38, 30), 4)
