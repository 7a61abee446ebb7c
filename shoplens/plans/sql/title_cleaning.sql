-- Product titles without bracketed text, quantities, promotional phrases and non-letters.
SELECT id,
       regexp_replace(
         regexp_replace(
           regexp_replace(
             regexp_replace(content_name, '【.*?】|\[.*?\]|\(.*?\)|（.*?）|「.*?」', '', 'g'),
             '(?i)[*x]?[0-9]+(?:\.[0-9]+)?\s*(?:kg|ml|g|l|袋|盒|瓶|支|包|斤)', '', 'g'),
           '包邮|特价|买一送一|买二送一|第二件半价|限时抢购|热卖|促销装|新品|预售', '', 'g'),
         '[^\pL]', '', 'g') AS clean
FROM products WHERE content_name IS NOT NULL
